"""Impute missing or unparseable scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.functions.scores import exact_average, clamp_score
from aulario.operators.joins import lookup_join
from aulario.settings import TOP_SCORE
from aulario.storage import materialize

# Hold out every tenth score by source position to evaluate the estimates.
HOLD_OUT_EVERY = 10

EFFECTS = ("asignatura", "lote", "id_alumno")

# Pseudo-count: each effect is shrunk as if its group had this many extra scores with zero residual.
_SHRINKAGE = 3


def estimate_scores(grades: DataFrame, max_score: float = TOP_SCORE) -> DataFrame:
    """Compute an ``estimate`` for every ``missing`` and ``held_out`` score.

    The estimate is the global mean plus effects for the subject, the batch (one teacher's grades for one
    term) and the student. Each effect is fitted to the residuals of the preceding ones, and is
    0 for a group with no training scores.
    """
    score, estimate = F.col("nota"), F.col("estimate")
    kind = F.when(score.isNull(), "missing").when(
        F.col("fila") % HOLD_OUT_EVERY == 0, "held_out"
    )
    is_training = F.col("kind").isNull()
    df = materialize(grades.select("fila", *EFFECTS, kind.alias("kind"), score))
    global_mean = (
        df.where(is_training)
        .agg(F.coalesce(exact_average(), F.lit(max_score / 2)))
        .first()[0]
    )
    df = df.withColumn("estimate", F.lit(global_mean))
    # Sum integer thousandths so that the result is independent of row order.
    residual_sum = F.sum(F.rint((score - estimate) * 1000)) / 1000
    effect = (residual_sum / (F.count("*") + _SHRINKAGE)).alias("effect")
    for key in EFFECTS:
        effects_df = df.where(is_training).groupBy(key).agg(effect)
        df = (
            lookup_join(df, effects_df, [key], "left", split_by="fila")
            .withColumn("estimate", estimate + F.zeroifnull("effect"))
            .drop("effect")
        )
    return df.where(~is_training).select(
        "fila",
        "id_alumno",
        "asignatura",
        "kind",
        score,
        clamp_score(estimate, max_score).alias("estimate"),
    )
