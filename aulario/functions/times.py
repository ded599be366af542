"""Column expressions for dates and UTC timestamps, all independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.functions.text import WHITE_SPACE_CLASS
from aulario.settings import DATE_FORMATS

# A grade is late when it arrives more than thirty days after it was entered.
LATE_AFTER_SECONDS = 30 * 24 * 3600

# Regex for each supported date format symbol.
_FORMAT_SYMBOLS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "M": "(?<month>[0-9]{1,2})",
    "d": "(?<day>[0-9]{1,2})",
    "H": "(?:[01]?[0-9]|2[0-3])",
    "m": "[0-5]?[0-9]",
    "s": "[0-5]?[0-9]",
}
_ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)


def _date_format_to_regex(date_format: str) -> str:
    symbols = re.findall("[A-Za-z]+", date_format)
    if not {"yyyy", "M", "d"} <= set(symbols) <= _FORMAT_SYMBOLS.keys():
        raise ValueError(
            f"{date_format!r} must have yyyy, M and d, and may have H, m and s"
        )
    date_regex = re.sub(
        "[A-Za-z]+", lambda match: _FORMAT_SYMBOLS[match[0]], re.escape(date_format)
    )
    return rf"\A{WHITE_SPACE_CLASS}*+{date_regex}{WHITE_SPACE_CLASS}*+\z"


def normalize_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Normalize ``text`` to yyyy-MM-dd using the first format that gives a valid date, or null if none does."""
    candidates = [
        F.when(
            text.rlike(pattern),
            F.regexp_replace(text, pattern, "${year}-${month}-${day}"),
        )
        for pattern in map(_date_format_to_regex, formats)
    ]
    return F.coalesce(*(candidate.try_cast("date") for candidate in candidates)).cast(
        "string"
    )


def is_calendar_year(text: Column) -> Column:
    """Check whether a school year has four digits, making it safe for sorting and arithmetic."""
    return text.rlike(r"\A[0-9]{4}\z")


def parse_time(text: Column) -> Column:
    """Parse a yyyy-MM-ddTHH:mm:ss timestamp with up to six fractional digits, or null if invalid."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def format_time(moment: Column) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss.SSSSSS.

    Avoids ``date_format``, which converts through the session time zone and shifts times in a DST gap.
    """
    text = moment.cast("string")
    whole_seconds = F.translate(F.substring(text, 1, 19), " ", "T")
    return F.concat(whole_seconds, F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def to_utc(timestamp: Column) -> Column:
    """Convert a time zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.unix_micros(timestamp).cast("decimal(18,0)") / 1_000_000
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    microseconds = F.call_function(
        "div", end - start, F.expr("INTERVAL '0.000001' SECOND")
    )
    return microseconds / 1e6


def month_start(moment: Column) -> Column:
    return F.trunc(moment.cast("date"), "month")
