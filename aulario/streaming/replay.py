"""Backfill a streaming job from a landed table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.session import run_in_parallel
from aulario.storage import create_scratch_folder
from aulario.streaming.job import StreamingJob

# Each range is written by only some of the input tasks. Small row groups let all tasks read it in parallel.
_ROW_GROUP_BYTES = 1024 * 1024


def replay(job: StreamingJob, df: DataFrame, order_col: str, batches: int = 3) -> None:
    """Replay ``df`` into a new ``job`` as a file stream, in consecutive ranges of the numeric ``order_col``.

    The job is started and stopped for each range, so each batch resumes from the checkpoint.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    staging_dir = folder / "waiting"
    input_dir = (folder / "inbox").create()

    def write_batch(index: int, batch_df: DataFrame) -> None:
        batch_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            (staging_dir / f"batch-{index}").path
        )

    # Write each range separately, since a single partitioned write would sort each task's entire input.
    batch_dfs = _split_into_ranges(df, order_col, batches)
    run_in_parallel(
        spark,
        *(
            partial(write_batch, index, batch_df)
            for index, batch_df in enumerate(batch_dfs)
        ),
    )
    stream_df = spark.readStream.schema(df.schema).parquet(
        input_dir.path, recursiveFileLookup=True
    )
    for index in range(len(batch_dfs)):
        (staging_dir / f"batch-{index}").move_to(input_dir / f"batch-{index}")
        job.catch_up(stream_df)


def _split_into_ranges(
    df: DataFrame, order_col: str, max_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``max_ranges`` non-empty ranges of ``order_col``. Empty input yields one range."""
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None:
        return [df]
    width = (max_value - min_value) // max_ranges + 1
    starts = range(min_value, max_value + 1, width)
    range_dfs = (
        df.where(F.col(order_col).between(start, min(start + width - 1, max_value)))
        for start in starts
    )
    return [range_df for range_df in range_dfs if not range_df.isEmpty()]
