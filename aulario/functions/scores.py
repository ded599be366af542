"""Column expressions for parsing, scaling, averaging and classifying scores.

Clean scores have one decimal place, so they are summed as whole tenths. These sums are exact, which
makes means and rounding ties deterministic regardless of how the rows are partitioned.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.functions.text import WHITE_SPACE_CLASS, ends_between
from aulario.settings import TOP_SCORE

MAX_PERCENT = 100.0

# Performance classes as (minimum mean, label) pairs.
PERFORMANCE_BANDS = (
    (4.5, "Destacado"),
    (4.0, "Muy Bueno"),
    (3.5, "Bueno"),
    (3.0, "Regular"),
)
AT_RISK = "En Riesgo"
UNGRADED = "Sin Calificaciones"

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_DECIMAL = rf"\A{WHITE_SPACE_CLASS}*+({_DECIMAL}){WHITE_SPACE_CLASS}*+\z"


def coerce_numeric(text: Column) -> Column:
    """Parse ``text`` as a decimal number, or null if invalid. A plain cast would accept '4.5d' and 'NaN'."""
    # If the text starts and ends with a digit, a cast accepts only decimals and 0x-prefixed hexadecimals.
    is_safe_to_cast = ends_between(text, "0", "9") & ~text.between("0:", "0~")
    numeric_text = F.when(is_safe_to_cast, text).otherwise(
        F.regexp_extract(text, _PADDED_DECIMAL, 1)
    )
    return numeric_text.try_cast("double")


def round_half_even(value: Column, places: int) -> Column:
    """Round a double half to even by scaling it, rounding to the nearest integer and scaling back."""
    factor = 10.0**places
    return F.rint(value * factor) / factor


def from_percent(score: Column, top_score: float | Column = TOP_SCORE) -> Column:
    """Convert a percentage to the school network's grading scale, rounded to two decimal places."""
    return round_half_even(score / (MAX_PERCENT / top_score), 2)


def clamp_score(score: Column, top_score: float | Column = TOP_SCORE) -> Column:
    """Clamp ``score`` to [0, ``top_score``], preserving nulls and normalizing negative zero."""
    return F.when(score <= 0, 0.0).when(score > top_score, top_score).otherwise(score)


def clamp_round(score: Column, top_score: float | Column = TOP_SCORE) -> Column:
    """Clean ``score`` by clamping it to the grading scale and rounding to one decimal place."""
    return round_half_even(clamp_score(score, top_score), 1)


def is_out_of_range(score: Column, top_score: float = TOP_SCORE) -> Column:
    return ~score.between(0, top_score)


def scale_ceiling(score: Column) -> Column:
    """Return the per-row value whose maximum over a delivery is used to detect its scale.

    A null score maps to infinity, since it rules out percentages just as a score above 100
    does.
    """
    return F.coalesce(score, F.lit(math.inf))


def looks_like_percent(
    ceiling: Column, top_score: float | Column = TOP_SCORE
) -> Column:
    """Check whether a delivery contains percentages, given its maximum ``scale_ceiling``."""
    return (ceiling > top_score) & (ceiling <= MAX_PERCENT)


def rescale(
    score: Column, is_percent: Column, top_score: float | Column = TOP_SCORE
) -> Column:
    """Convert ``score`` to the grading scale where ``is_percent`` is true, without clamping."""
    return F.when(is_percent, from_percent(score, top_score)).otherwise(score)


def credible(score: Column, top_score: float = TOP_SCORE) -> Column:
    """Null out clean scores so low that their delivery was probably misclassified as percentages."""
    return F.when(score > top_score / 10, score)


def to_tenths(score: Column | str = "nota") -> Column:
    """Convert a clean score to a whole number of tenths."""
    return F.rint((F.col(score) if isinstance(score, str) else score) * 10)


def exact_mean(total_tenths: Column | str, count: Column | str) -> Column:
    """Return the unrounded mean, or null if ``count`` is 0. Equal fractions yield identical doubles."""
    return F.try_divide(total_tenths, count) / 10


def rounded_mean(total_tenths: Column, count: Column) -> Column:
    """Return the mean rounded half to even to two decimal places, or null if ``count`` is 0."""
    return F.rint(F.try_divide(total_tenths * 10, count)) / 100


def exact_average(score: Column | str = "nota") -> Column:
    """Aggregate a group's non-null clean scores into their ``exact_mean``."""
    return exact_mean(F.sum(to_tenths(score)), F.count(score))


def rounded_average(score: Column | str = "nota") -> Column:
    """Aggregate a group's non-null clean scores into their ``rounded_mean``."""
    return rounded_mean(F.sum(to_tenths(score)), F.count(score))


def population_variance(score: Column | str = "nota") -> Column:
    """Aggregate clean scores into their population variance, using exact sums so equal scores give 0."""
    tenths, count = to_tenths(score), F.count(score)
    mean = F.try_divide(F.sum(tenths), count)
    return F.abs(F.try_divide(F.sum(tenths * tenths), count) - mean * mean) / 100


def classify_bands(
    mean: Column, bands: Sequence[tuple[float, str]] = PERFORMANCE_BANDS
) -> Column:
    """Map a rounded mean to its performance class."""
    label = F.when(mean.isNull(), UNGRADED)
    for min_mean, band_name in sorted(bands, reverse=True):
        label = label.when(mean >= min_mean, band_name)
    return label.otherwise(AT_RISK)
