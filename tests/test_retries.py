"""Results must not change when failed tasks are retried."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from aulario.catalogue import discover_queries
from aulario.records.landed import Records
from tests.support import assert_matches_sql


@pytest.fixture
def unreliable_scans(monkeypatch):
    """Make every task that reads the source row number (``fila``) fail on its first attempt."""

    @F.arrow_udf("bigint")
    def fail_on_first_attempt(values: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")
        return values

    original_raw = Records.raw
    monkeypatch.setattr(
        Records,
        "raw",
        lambda *args: original_raw(*args).withColumn(
            "fila", fail_on_first_attempt("fila")
        ),
    )


@pytest.mark.parametrize("name", ["enrollment_status_at_grading"])
def test_jobs_that_split_hot_keys_tolerate_task_retries(
    spark, as_if_large, unreliable_scans, odd_dir, name
):
    assert_matches_sql(discover_queries()[name](spark, odd_dir), odd_dir, name)
