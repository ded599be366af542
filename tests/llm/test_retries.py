"""Operators that shuffle must return the same rows when failed tasks are retried."""

from functools import partial

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from aulario.llm.mixing import mix_sources
from aulario.llm.near_duplicates import drop_near_duplicates
from aulario.llm.substrings import remove_repeated_passages
from aulario.sources.landed import read_table
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        remove_repeated_passages,
        partial(mix_sources, weights=[1], budget_share=0.5),
    ],
)
def test_task_retries_do_not_change_output(spark, small_data_dir, operator):
    @F.arrow_udf("string")
    def fail_on_first_attempt(texts: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")
        return texts

    documents_df = read_table(spark, small_data_dir, "documents")
    assert_rows_equal(
        operator(documents_df.withColumn("text", fail_on_first_attempt("text"))),
        operator(documents_df),
    )
