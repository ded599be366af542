"""Strict JSON parsing that preserves the source text of every scalar.

``from_json`` on its own accepts trailing content, normalizes ``1.50`` to ``1.5``, and can't
distinguish the string ``"{}"`` from an empty object. Scalars are therefore tagged first: the string
``"abc"`` becomes ``"=abc"`` and the literal ``1.50`` becomes ``"1.50="``. Tagging doesn't change a
document's validity. Objects are then parsed as maps of tagged strings, which the functions below decode.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_SCHEMA = "map<string,string>"

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_LITERAL = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false"

# A string may be unterminated in truncated input, and a literal matches only in a value position.
# The lookahead on the first character makes matching a third faster.
_STRING_TOKEN = rf'"({_STRING_BODY})(?:"|\\?\z)'
_LITERAL_TOKEN = rf"(?<![0-9])({_LITERAL})(?=\s*+[,}}\]])"
_SCALAR = rf'(?s)(?=["0-9tf-])(?:{_STRING_TOKEN}|{_LITERAL_TOKEN})'
_TAGGED_SCALAR = rf'(")=({_STRING_BODY}")|"([^"=]++)="'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _tag_scalars(text: Column) -> Column:
    return F.regexp_replace(text, _SCALAR, '"$2=$1"')


def _untag_scalars(text: Column) -> Column:
    return F.regexp_replace(text, _TAGGED_SCALAR, "$1$2$3")


def _parse(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON document, or return null.

    The sentinel key ``end`` is reached only if there is no trailing content. Tagged input can't spoof it.
    """
    wrapped_json = F.concat(
        F.lit('{"body":'), _tag_scalars(text), F.lit(',"end":null}')
    )
    wrappers = F.array(
        F.from_json(wrapped_json, f"map<string,{schema}>", _STRICT_JSON_OPTIONS)
    )
    valid_wrappers = F.filter(
        wrappers, lambda parsed: F.map_keys(parsed) == F.lit(["body", "end"])
    )
    return F.get(valid_wrappers, 0)["body"]


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a JSON object, or return null."""
    return _parse(text, OBJECT_SCHEMA)


def parse_objects(text: Column, envelope_key: str) -> Column:
    """Parse an array of objects at the top level of ``text`` or under ``envelope_key``, or return null.

    A JSON ``null`` in the array is preserved as a null element.
    """
    tagged_key = f"={envelope_key}"
    nested_objects = _parse(text, f"struct<`{tagged_key}`:array<{OBJECT_SCHEMA}>>")[
        tagged_key
    ]
    return F.when(text.rlike(r"\A\s*+\{"), nested_objects).otherwise(
        _parse(text, f"array<{OBJECT_SCHEMA}>")
    )


def last_key_wins(parsed: Column) -> Column:
    """Deduplicate an object's keys, keeping the last value for each."""
    keys = F.array_distinct(F.map_keys(parsed))

    def get_last_value(target_key: Column) -> Column:
        return F.element_at(
            F.map_values(F.map_filter(parsed, lambda key, _: key == target_key)), -1
        )

    deduplicated = F.map_from_arrays(keys, F.transform(keys, get_last_value))
    return F.when(F.size(keys) < F.size(parsed), deduplicated).otherwise(parsed)


def get_distinct_keys(objects: Column) -> Column:
    """Return the distinct keys of an array of objects, in order of first occurrence."""
    keys = F.array_distinct(
        F.flatten(F.transform(objects, lambda parsed: F.map_keys(parsed)))
    )
    return F.transform(keys, string_value)


def get_member(parsed: Column, key: str) -> Column:
    """Return the tagged value for ``key``, or null if it is missing or null."""
    return parsed[f"={key}"]


def get_extra_members(parsed: Column, known_keys: Iterable[str]) -> Column:
    """Return an untagged map of the members not in ``known_keys``, with values decoded by ``scalar_text``."""
    extra_members = F.map_filter(
        parsed, lambda key, _: ~key.isin(*(f"={known_key}" for known_key in known_keys))
    )
    decoded_members = F.transform_values(
        extra_members, lambda _, value: scalar_text(value)
    )
    return F.transform_keys(decoded_members, lambda key, _: string_value(key))


def string_value(value: Column) -> Column:
    """Return the contents of a tagged string, or null for any other JSON type."""
    return F.when(value.startswith("="), F.substr(value, F.lit(2)))


def literal_text(value: Column) -> Column:
    """Return the source text of a number or boolean, or null for any other JSON type."""
    return F.when(
        value.endswith("=") & ~value.startswith("="), F.substring_index(value, "=", 1)
    )


def scalar_text(value: Column) -> Column:
    """Return a string, number or boolean as text, or null for an array or object."""
    return F.coalesce(string_value(value), literal_text(value))


def value_as_text(value: Column) -> Column:
    """Return a scalar as text, or an array or object as JSON."""
    return F.coalesce(scalar_text(value), _untag_scalars(value))


def with_members(text: Column, parsed: Column, members: Mapping[str, Column]) -> Column:
    """Upsert the non-null ``members`` into the JSON object ``text`` and return it on a single line.

    ``parsed`` must be ``parse_object(text)``. The object is re-serialized only if a key must be replaced.
    """
    upsert_keys = F.array(
        *(F.when(value.isNotNull(), f"={key}") for key, value in members.items())
    )
    unchanged_members = F.map_filter(
        F.from_json(_tag_scalars(text), "map<string,variant>"),
        lambda key, _: F.array_position(upsert_keys, key) == 0,
    )
    has_key_conflict = F.arrays_overlap(F.map_keys(parsed), upsert_keys)
    base_json = F.coalesce(
        F.when(has_key_conflict, _untag_scalars(F.to_json(unchanged_members))), text
    )
    upsert_json = F.to_json(
        F.struct(*(value.alias(key) for key, value in members.items())),
        {"ignoreNullFields": "true"},
    )
    body = F.concat_ws(
        ",", *(_extract_object_body(part) for part in (base_json, upsert_json))
    )
    return F.concat(F.lit("{"), F.regexp_replace(body, r"[\r\n]", " "), F.lit("}"))


def _extract_object_body(text: Column) -> Column:
    """Return the text inside an object's braces as a one-element array, or an empty array for ``{}``."""
    return F.regexp_extract_all(text, F.lit(r'(?s)\A\s*+\{\s*+(".*)\}\s*+\z'), 1)
