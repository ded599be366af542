"""Format-preserving pseudonymization of PII, using a keyed Feistel network built from Spark SQL functions.

Each valid value is encoded as an array of mixed-radix symbols, permuted, and decoded to its original format.
Pseudonyms therefore remain valid, equal values get equal pseudonyms in every document, and distinct
values stay distinct. No lookup table or shuffle is required.
"""

import string
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.llm.frames import AliasedFrame, let

ROUNDS = 10

# Takes arrays of symbols and of their radices, and a tweak that selects one of the key's permutations.
Cipher = Callable[[Column, Column, Column], Column]

# Each character is replaced by one from the same alphabet. Characters outside these alphabets are unchanged.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüýß",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ",
)

_MONTHS = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Order matters: the first format that round-trips the date string is used.
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "dd.MM.yyyy",
    "dd-MM-yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
)
_FIRST_YEAR, _YEARS = 1900, 200
# Under 4% of permuted dates are invalid, so the probability that every attempt fails is below 1e-22.
_DATE_ATTEMPTS = 16

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|CR|DE|GB|IE",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|DO|GT|HU|PL|SV",
    29: "BR|UA",
    31: "MT",
}


def feistel(
    key: str, symbols: Column, radices: Column, tweak: Column, *, undo: bool = False
) -> Column:
    """Apply a keyed permutation, or its inverse if ``undo`` is set, to symbols that are each below their radix.

    The two halves are the symbols at even and odd indices. Each round adds to one half a keystream derived
    from the SHA-256 digest of the key, the tweak, the round number and the other half.
    """
    first_round, last_round, sign = (ROUNDS, 1, -1) if undo else (1, ROUNDS, 1)

    def apply_round(
        radix: Column, bound_tweak: Column, state: Column, round_num: Column
    ) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_num % 2).cast(
            "array<string>"
        )

        def shift_symbol(digest: Column, symbol: Column, i: Column) -> Column:
            shifted = F.pmod(
                symbol + sign * F.pmod(F.xxhash64(digest, i), radix[i]), radix[i]
            )
            return F.when(i % 2 == round_num % 2, shifted).otherwise(symbol)

        digest = F.sha2(
            F.concat_ws(" ", F.lit(key), bound_tweak, round_num, fixed_half), 256
        )
        return let(
            digest,
            lambda bound: F.transform(
                state, lambda symbol, i: shift_symbol(bound, symbol, i)
            ),
        )

    def run_rounds(params: Column) -> Column:
        rounds = F.sequence(F.lit(first_round), F.lit(last_round))
        initial = symbols.cast("array<long>")
        return F.aggregate(
            rounds,
            initial,
            lambda state, r: apply_round(params["radices"], params["tweak"], state, r),
        )

    return let(F.struct(radices.alias("radices"), tweak.alias("tweak")), run_rounds)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<long>")


def _permute_digits(digits: Column, cipher: Cipher, tweak: Column) -> Column:
    return cipher(digits, F.array_repeat(F.lit(10), F.size(digits)), tweak)


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return _interleave(F.split(value, "[0-9]"), digits.cast("array<string>"))


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )


def _with_check_digit(payload: Column) -> Column:
    """Append the Luhn check digit to ``payload``."""
    weighted = F.transform(F.reverse(payload), lambda digit, i: digit * (2 - i % 2))
    total = F.aggregate(
        weighted, F.lit(0).cast("long"), lambda acc, x: acc + x % 10 + F.floor(x / 10)
    )
    return F.array_append(payload, F.pmod(-total, F.lit(10)))


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a Luhn-valid card number, preserving its first digit and recomputing the check digit."""

    def build_pseudonym(digits: Column) -> Column:
        is_valid = _with_check_digit(F.slice(digits, 1, F.size(digits) - 1)) == digits
        middle = _permute_digits(
            F.slice(digits, 2, F.size(digits) - 2), cipher, digits[0].cast("string")
        )
        return F.when(
            is_valid,
            _replace_digits(
                value, let(F.array_prepend(middle, digits[0]), _with_check_digit)
            ),
        )

    return let(_extract_digits(value), build_pseudonym)


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IBAN that passes the mod-97 check, preserving letters and recomputing the check digits."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))

    def build_iban(bban: Column) -> Column:
        symbols = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit("[A-Z0-9]"), 0
        )
        remainder = F.aggregate(
            F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int")),
            F.lit(0),
            lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, bban)

    permuted = let(
        _extract_digits(account),
        lambda digits: _permute_digits(digits, cipher, country),
    )
    return F.when(
        build_iban(account) == value,
        let(_replace_digits(account, permuted), build_iban),
    )


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Permute up to the last ten digits of an 8- to 15-digit number, preserving a delimited country code."""

    def build_pseudonym(digits: Column) -> Column:
        prefix_len = F.greatest(
            F.size(digits) - 10,
            F.length(F.regexp_extract(value, r"^\+(\d{1,3}\b|\d)", 1)),
        )
        national = _permute_digits(
            F.slice(digits, prefix_len + 1, 10), cipher, F.lit("")
        )
        return F.when(
            F.size(digits).between(8, 15),
            _replace_digits(value, F.concat(F.slice(digits, 1, prefix_len), national)),
        )

    return let(_extract_digits(value), build_pseudonym)


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a valid SSN: area 001 to 899 excluding 666, with a nonzero group and serial."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = F.array(area - 1 - (area > 666).cast("long"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("long"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return F.when(
        is_valid, let(cipher(symbols, F.lit([898, 99, 9999]), F.lit("")), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's digit count. Octets must be below 256."""

    def build_pseudonym(octets: Column) -> Column:
        offsets = F.transform(
            octets,
            lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = F.transform(
            octets,
            lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        permuted = cipher(
            F.zip_with(octets, offsets, lambda octet, offset: octet - offset),
            radices,
            radices.cast("string"),
        )
        new_octets = F.zip_with(
            permuted, offsets, lambda symbol, offset: (symbol + offset).cast("string")
        )
        return F.when(F.array_max(octets) < 256, F.array_join(new_octets, "."))

    return let(F.split(value, r"\.").cast("array<long>"), build_pseudonym)


def _permute_date(date: Column, cipher: Cipher) -> Column:
    """Permute a date, preserving the digit counts of its month and day, and whether the day is at most 12.

    This keeps the inferred day/month order the same. Invalid dates are permuted again (cycle walking).
    """
    is_one_digit_month = F.month(date) < 10
    day = F.dayofmonth(date)
    first_month = F.when(is_one_digit_month, 1).otherwise(10)
    n_months = F.when(is_one_digit_month, 9).otherwise(3)
    first_day = F.when(day < 10, 1).when(day < 13, 10).otherwise(13)
    radices = F.array(
        F.lit(_YEARS), n_months, F.when(day < 10, 9).when(day < 13, 3).otherwise(19)
    )

    def decode_date(symbols: Column) -> Column:
        month = F.make_date(
            (symbols[0] + _FIRST_YEAR).cast("int"),
            (symbols[1] + first_month).cast("int"),
            F.lit(1),
        )
        candidate = F.date_add(month, (symbols[2] + first_day - 1).cast("int"))
        return F.when(candidate <= F.last_day(month), candidate)

    def cycle_walk(symbols: Column, attempt: Column) -> Column:
        should_permute = (attempt == 1) | decode_date(symbols).isNull()
        return F.when(
            should_permute, cipher(symbols, radices, radices.cast("string"))
        ).otherwise(symbols)

    initial = F.array(
        F.year(date) - _FIRST_YEAR, F.month(date) - first_month, day - first_day
    ).cast("array<long>")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_DATE_ATTEMPTS)), initial, cycle_walk, decode_date
    )


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a valid date from 1900 to 2099. The format is preserved and does not affect the mapping."""

    def parse_date(fmt: str) -> Column:
        date = F.try_to_date(value, fmt)
        return F.when(
            F.date_format(date, fmt) == value,
            F.struct(F.lit(fmt).alias("layout"), date.alias("day")),
        )

    def format_date(source_fmt: Column, date: Column) -> Column:
        return F.coalesce(
            *(
                F.when(source_fmt == fmt, F.date_format(date, fmt))
                for fmt in _DATE_FORMATS
            )
        )

    def build_pseudonym(parsed: Column) -> Column:
        in_range = F.year(parsed["day"]).between(_FIRST_YEAR, _FIRST_YEAR + _YEARS - 1)
        return F.when(
            in_range,
            let(
                _permute_date(parsed["day"], cipher),
                partial(format_date, parsed["layout"]),
            ),
        )

    return let(F.coalesce(*map(parse_date, _DATE_FORMATS)), build_pseudonym)


def _permute_characters(value: Column, cipher: Cipher, tweak: Column) -> Column:
    """Permute the letters and digits of ``value``, each within its alphabet."""

    def get_alphabet(char: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.lit(alphabet).contains(char), alphabet)
                for alphabet in _ALPHABETS
            ),
            char,
        )

    def build_pseudonym(alphabets: Column) -> Column:
        symbols = F.zip_with(
            chars, alphabets, lambda char, alphabet: F.position(char, alphabet) - 1
        )
        permuted = cipher(symbols, F.transform(alphabets, F.length), tweak)
        return F.array_join(
            F.zip_with(
                alphabets,
                permuted,
                lambda alphabet, i: F.substr(alphabet, i + 1, F.lit(1)),
            ),
            "",
        )

    chars = F.regexp_extract_all(value, F.lit("(?s)."), 0)
    return let(F.transform(chars, get_alphabet), build_pseudonym)


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Permute the local part of an email address. The domain is preserved and used as the tweak."""
    domain = F.substring_index(value, "@", -1)
    return F.concat(
        _permute_characters(F.substring_index(value, "@", 1), cipher, F.lower(domain)),
        F.lit("@"),
        domain,
    )


_SECRET_PREFIX = r"""(?:AKIA(?=[A-Z0-9]{16}\b)|(?i:password|passwd|secret|token|api_?key)"? ?(?:= ?["']?|: ?["']))"""


def _pseudonymize_secret(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a secret, preserving an access key ID's prefix or the name a password or token is assigned to."""
    prefix = F.regexp_extract(value, f"^{_SECRET_PREFIX}", 0)
    return F.concat(
        prefix,
        _permute_characters(F.substr(value, F.length(prefix) + 1), cipher, F.lit("")),
    )


class PiiKind(NamedTuple):
    """The regex for a kind of PII and its pseudonymization function, which returns null for invalid values."""

    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


def _number(pattern: str) -> str:
    """Wrap ``pattern`` so it doesn't match inside a longer number or a word. A T-prefixed time may follow."""
    return rf"(?=[\d(+])(?<!\d[.-])(?:{pattern})(?![.-]?\d|(?!T\d)\p{{L}})"


_OCTET = r"(?:0|[1-9]\d{0,2})"
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Where patterns overlap, the first one takes precedence.
PII_KINDS = {
    "email": PiiKind(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[\p{L}\d-]++(?:\.[\p{L}\d-]++)++",
        _pseudonymize_email,
    ),
    "secret": PiiKind(rf"{_SECRET_PREFIX}[A-Za-z0-9_+/-]{{8,}}+", _pseudonymize_secret),
    "bank_account": PiiKind(
        rf"(?=[A-Z][A-Z]\d)(?:{_IBAN})(?![\p{{L}}\d])", _pseudonymize_iban
    ),
    "card": PiiKind(
        _number(r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"),
        _pseudonymize_card,
    ),
    "social_security_number": PiiKind(_number(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "ip_address": PiiKind(
        _number(rf"{_OCTET}(?:\.{_OCTET}){{3}}"), _pseudonymize_ip_address
    ),
    "phone": PiiKind(
        _number(
            r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 \d{3} \d{3}[ -]\d{4}"
            r"|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
        ),
        _pseudonymize_phone,
    ),
    "date": PiiKind(
        _number(
            rf"\d{{4}}[-/]\d\d[-/]\d\d|\d\d?[-/.]\d\d?[-/.]\d{{4}}|\d\d? {_MONTHS} \d{{4}}"
        )
        + rf"|{_MONTHS} \d\d?, \d{{4}}\b",
        _pseudonymize_date,
    ),
}


def with_pseudonyms(
    text: Column,
    key: str,
    kinds: Collection[str] = tuple(PII_KINDS),
    *,
    undo: bool = False,
) -> Column:
    """Pseudonymize each valid value of the selected ``PII_KINDS`` in ``text``, or restore it if ``undo`` is set.

    All other text is unchanged. Only month names can change the text's length.
    """
    if not key or not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(
            f"a key is needed, and some of the kinds {', '.join(PII_KINDS)}"
        )
    selected_kinds = {name: kind for name, kind in PII_KINDS.items() if name in kinds}
    ciphers = {
        name: partial(feistel, f"{name} {key}", undo=undo) for name in selected_kinds
    }
    pii_pattern = rf"(?<![\p{{L}}\d])(?:{'|'.join(kind.pattern for kind in selected_kinds.values())})"

    def pseudonymize_match(value: Column) -> Column:
        candidates = (
            F.when(
                value.rlike(rf"^(?:{kind.pattern})\z"),
                kind.pseudonym(value, ciphers[name]),
            )
            for name, kind in selected_kinds.items()
        )
        return F.coalesce(*candidates, value)

    def replace_matches(matches: Column) -> Column:
        replaced = _interleave(
            F.split(text, pii_pattern), F.transform(matches, pseudonymize_match)
        )
        return F.when(F.size(matches) > 0, replaced).otherwise(text)

    # Every match contains one of these markers and most texts have none, so prefilter to skip the full regex.
    may_contain_pii = text.rlike("[0-9@=:]") | text.contains("AKIA")
    return F.when(
        may_contain_pii,
        let(F.regexp_extract_all(text, F.lit(pii_pattern), 0), replace_matches),
    ).otherwise(text)


def pseudonymize(
    documents: DataFrame,
    key: str,
    kinds: Collection[str] = tuple(PII_KINDS),
    *,
    undo: bool = False,
) -> DataFrame:
    """Apply ``with_pseudonyms`` to each document's full ``text``, preserving all rows and columns.

    Null and empty texts are unchanged, duplicate rows stay identical, and empty input gives empty output.
    Anyone with ``key`` can ``undo`` the pseudonyms. The key appears in the query plan, so secure the event logs too.
    """
    aliased = AliasedFrame(documents)
    text = with_pseudonyms(aliased["text"].cast("string"), key, kinds, undo=undo)
    return aliased.restore(aliased.replace("text", text))
