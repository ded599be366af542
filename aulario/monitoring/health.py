"""Health checks on the monitor table. An installation is identified by its ``log_path``."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.functions.times import parse_time, seconds_between
from aulario.operators.columns import union_all
from aulario.operators.keyed import dedup_keep_first, null_safe_join_conditions
from aulario.operators.percentiles import exact_percentiles
from aulario.operators.temporal import find_overlapping_intervals
from aulario.operators.timeline import Timeline
from aulario.schemas import FAILED, OK

# A run's volume is compared with the median of this many preceding successful runs.
BASELINE_RUNS = 7


def _succeeded() -> Column:
    return F.col("status") == OK


def _filter_valid_runs(monitor: DataFrame, *columns: str) -> DataFrame:
    """Return the runs with a non-null ``log_path`` and a valid ``start`` timestamp."""
    runs = monitor.select(
        "log_path", "run_id", parse_time(F.col("start_ts")).alias("start"), *columns
    )
    return runs.dropna(subset=["log_path", "start"])


def _build_run_timeline(runs: DataFrame) -> Timeline:
    return Timeline.of(runs, ["log_path"], ["start", "run_id"])


def compute_daily_health(monitor: DataFrame) -> DataFrame:
    """Aggregate outcomes, durations and output rows by day. Runs without a valid start share a null date."""
    duration = F.col("duration_s")
    include_duration = _succeeded() & (F.abs(duration) < math.inf)
    runs = monitor.withColumns(
        {
            "run_date": parse_time(F.col("start_ts")).cast("date"),
            "seconds": F.when(include_duration, duration),
        }
    )
    ok_runs = F.count_if(_succeeded())
    failed_runs = F.count_if(F.col("status") == FAILED)
    daily_df = runs.groupBy("run_date").agg(
        F.count("*").alias("runs"),
        F.count_distinct("log_path").alias("installations"),
        ok_runs.alias("ok_runs"),
        failed_runs.alias("failed_runs"),
        (F.count("*") - ok_runs - failed_runs).alias("other_runs"),
        F.avg("seconds").alias("mean_duration_s"),
        F.zeroifnull(F.sum(F.when(_succeeded(), F.col("final_rows")))).alias(
            "rows_produced"
        ),
    )
    p95_df = exact_percentiles(
        runs, ["run_date"], "seconds", {"p95_duration_s": 95}, row_id="run_id"
    )
    return (
        daily_df.alias("day")
        .join(
            p95_df.alias("slow"),
            null_safe_join_conditions("day", "slow", ["run_date"]),
            "left",
        )
        .select(
            *(f"day.{name}" for name in daily_df.columns[:-1]),
            "p95_duration_s",
            "rows_produced",
        )
    )


def find_volume_anomalies(monitor: DataFrame) -> DataFrame:
    """Find successful runs whose output row count is below 0.5x or above 1.5x their ``baseline``."""
    runs = _filter_valid_runs(monitor.where(_succeeded()), "final_rows").dropna(
        subset=["final_rows"]
    )
    previous_volumes = F.slice("volumes", 2, BASELINE_RUNS)
    volume, baseline = (
        F.col(name).cast("decimal(20,0)") for name in ("final_rows", "baseline")
    )
    anomaly_type = F.when(volume * 2 < baseline, "drop").when(
        volume * 2 > baseline * 3, "surge"
    )
    return (
        _build_run_timeline(runs)
        .recent("volumes", F.col("final_rows"), BASELINE_RUNS + 1)
        .rows()
        .where(F.size(previous_volumes) == BASELINE_RUNS)
        .withColumn(
            "baseline", F.get(F.sort_array(previous_volumes), BASELINE_RUNS // 2)
        )
        .select(
            "run_id", "log_path", "final_rows", "baseline", anomaly_type.alias("kind")
        )
        .dropna(subset=["kind"])
    )


def missed_days(monitor: DataFrame) -> DataFrame:
    """Find gaps of consecutive days on which an installation had no successful run.

    An installation is expected to run daily from its first run date to the latest run date of any installation.
    """
    day, has_success = F.col("day"), F.col("good")
    runs = _filter_valid_runs(monitor, "status").withColumn(
        "day", F.col("start").cast("date")
    )
    daily_df = runs.groupBy("log_path", day).agg(
        F.count("*").alias("runs"), (F.count_if(_succeeded()) > 0).alias("good")
    )
    # A successful sentinel day just after the latest run date closes each installation's trailing gap.
    sentinel_day = F.date_add(runs.agg(F.max(day)).scalar(), 1)
    sentinel_df = (
        daily_df.select("log_path")
        .distinct()
        .withColumns({"day": sentinel_day, "good": F.lit(True)})
    )
    # Window partitions stay bounded because an installation has at most one row per day.
    preceding_window = (
        Window.partitionBy("log_path")
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = F.coalesce(F.date_add("last_good_day", 1), F.min(day))
    return (
        union_all([daily_df, sentinel_df])
        .withColumn(
            "last_good_day", F.max(F.when(has_success, day)).over(preceding_window)
        )
        .groupBy("log_path", "last_good_day")
        .agg(
            gap_start.alias("first_day"),
            F.date_sub(F.max(day), 1).alias("last_day"),
            F.datediff(F.max(day), gap_start).cast("bigint").alias("missed_days"),
            F.sum(F.when(has_success, 0).otherwise(F.col("runs"))).alias("attempts"),
        )
        .where(F.col("missed_days") > 0)
        .drop("last_good_day")
    )


def find_overlapping_runs(monitor: DataFrame) -> DataFrame:
    """Find pairs of concurrent runs within an installation, with their overlap in seconds."""
    runs = (
        _filter_valid_runs(monitor, "end_ts")
        .withColumn("end", parse_time(F.col("end_ts")))
        .where(F.col("end") > F.col("start"))
    )
    overlap_seconds = seconds_between(
        F.col("second.start"), F.least("first.end", "second.end")
    )
    return find_overlapping_intervals(
        runs, ["log_path"], "start", "end", row_id="run_id"
    ).select(
        "log_path",
        F.col("first.run_id").alias("first_run_id"),
        F.col("second.run_id").alias("second_run_id"),
        overlap_seconds.alias("overlap_s"),
    )


def find_failure_incidents(monitor: DataFrame) -> DataFrame:
    """Group consecutive failed runs into incidents, each with the successful run that ended it, if any."""
    runs = _filter_valid_runs(monitor.where(F.col("status").isin(OK, FAILED)), "status")
    success_flag = _succeeded().cast("int")
    run_key = F.struct("start", "run_id")
    # Consecutive failures and their recovery run share the same count of preceding successes.
    return (
        _build_run_timeline(runs)
        .running_total("successes", success_flag)
        .rows()
        .groupBy(
            "log_path", (F.col("successes") - success_flag).alias("successes_before")
        )
        .agg(
            F.min(run_key).alias("first"),
            F.count_if(~_succeeded()).alias("failed_runs"),
            F.max(F.when(_succeeded(), run_key)).alias("recovery"),
        )
        .where(F.col("failed_runs") > 0)
        .select(
            "log_path",
            F.col("first.run_id").alias("first_run_id"),
            "failed_runs",
            F.col("recovery.run_id").alias("recovery_run_id"),
            seconds_between(F.col("first.start"), F.col("recovery.start")).alias(
                "recovery_s"
            ),
        )
    )


def reconcile(monitor: DataFrame, run_events: DataFrame) -> DataFrame:
    """Find runs whose monitor row and latest log event differ, or that are missing from either source."""
    outcome = F.struct("status", "final_rows")
    latest_events = dedup_keep_first(run_events, ["run_id"], F.desc("linea_id"))
    monitor_outcome = F.col("monitor")
    log_outcome = F.col("log")
    finding = (
        F.when(log_outcome.isNull(), "only_in_monitor")
        .when(monitor_outcome.isNull(), "only_in_log")
        .when(
            ~monitor_outcome["status"].eqNullSafe(log_outcome["status"]),
            "status_differs",
        )
        .otherwise("rows_differ")
    )
    return (
        monitor.select("run_id", outcome.alias("monitor"))
        .join(latest_events.select("run_id", outcome.alias("log")), "run_id", "full")
        .where(~monitor_outcome.eqNullSafe(log_outcome))
        .select(
            "run_id",
            finding.alias("finding"),
            monitor_outcome["status"].alias("monitor_status"),
            log_outcome["status"].alias("log_status"),
            monitor_outcome["final_rows"].alias("monitor_final_rows"),
            log_outcome["final_rows"].alias("log_final_rows"),
        )
    )


def fit_duration_model(monitor: DataFrame) -> DataFrame:
    """Return each successful run's actual and expected duration, using a least-squares fit on input size.

    A run is ``slow`` if it took more than twice the duration expected for its input row count.
    """
    duration = F.col("duration_s")
    input_rows = (
        F.col("source_csv_rows") + F.col("source_json_rows") + F.col("source_xml_rows")
    )
    runs = (
        monitor.where(_succeeded() & (duration > 0) & (duration < math.inf))
        .select("run_id", input_rows.alias("input_rows"), duration)
        .dropna()
    )
    # If the input size is constant, the slope is undefined and the fit falls back to the mean duration.
    regression = F.struct(
        F.zeroifnull(F.regr_slope(duration, "input_rows")).alias("slope"),
        F.avg("input_rows").alias("size"),
        F.avg(duration).alias("duration"),
    )
    expected = F.col("line.duration") + F.col("line.slope") * (
        F.col("input_rows") - F.col("line.size")
    )
    return (
        runs.withColumn("line", runs.agg(regression).scalar())
        .select(*runs.columns, expected.alias("expected_s"))
        .withColumn("slow", duration > 2 * F.col("expected_s"))
    )
