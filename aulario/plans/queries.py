"""Queries that load delivered files and publish results, each to a fresh scratch target."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario import schemas
from aulario.functions.text import or_empty
from aulario.operators.columns import conform_to_schema, union_all
from aulario.plans import archive
from aulario.records.extras import count_extra_values, drop_extra_columns
from aulario.records.landed import Records
from aulario.settings import DEFAULTS, Settings
from aulario.sinks.jdbc import SqlDatabase
from aulario.sources.deliveries import InputFolders
from aulario.sources.landed import read_table
from aulario.sources.verdicts import RejectedFilesError
from aulario.storage import materialize, create_scratch_folder

# Queries that load twice first process data received before 2025, and then all data.
EARLIER_CUTOFF = "2025-01-01"
EARLIER_RUN = "20250101000000-000001"
LATER_RUN = "20260401000000-000002"
RESUMED_RUN = "20260401000000-000001"
EARLIER_PASS_MARK = 3.5

# A student is inactive if no records for them have been received since this date.
ACTIVE_SINCE = "2024-01-01"

_READ_BACK_SCHEMA = {
    "object_name": "string",
    "row_key": "string",
    "mean_score": "double",
    "passed": "bigint",
    "failed": "bigint",
    "status": "string",
    "final_rows": "bigint",
}
