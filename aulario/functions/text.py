"""Column expressions for trimming whitespace and normalizing keys and text."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def ends_between(text: Column, low: str, high: str) -> Column:
    """Check whether ``text`` starts and ends with ASCII characters between ``low`` and ``high``.

    This is a cheap fast-path check that may give a false negative when the first character is ``high``.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    return text.between(low, high) & last_byte.between(low.encode(), high.encode())


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, preserving nulls."""
    # Trimming against a character set is slow, so skip it for the many values that clearly don't need it.
    return F.when(ends_between(text, "!", "~"), text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def normalize_key(value: Column) -> Column:
    """Normalize an ID or code for comparison: cast to string, trim, and replace null with ``''``."""
    return or_empty(strip(value.cast("string")))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return normalize_key(text) == ""


def all_non_empty(*columns: str) -> Column:
    """Check whether all of the given clean string columns are non-empty."""
    return ~F.lit("").isin(*map(F.col, columns))


def is_email(text: Column) -> Column:
    """Check whether ``text`` could be an email address rather than a placeholder such as 'sin correo'."""
    return text.contains("@")


def fold_spelling(text: Column) -> Column:
    """Strip accents, lowercase, and collapse consecutive whitespace into a single space.

    Spark has no built-in Unicode normalization, so non-ASCII text goes through an Arrow UDF that
    normalizes each distinct value once per batch.
    """

    def normalize(value: str) -> str:
        decomposed = unicodedata.normalize("NFD", value)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
        return re.sub(r"\s+", " ", unaccented.lower())

    @F.arrow_udf("string")
    def normalize_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return pa.array(
            map(normalize, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    non_ascii_text = F.when(F.octet_length(text) > F.length(text), text)
    return F.coalesce(
        normalize_batch(non_ascii_text),
        F.regexp_replace(F.lower(text), f"{WHITE_SPACE_CLASS}+", " "),
    )
