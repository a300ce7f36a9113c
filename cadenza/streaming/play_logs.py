"""Streaming play-count ingestion: partial reports in, per song and month totals out.

Play-count feeds deliver partial counts, sometimes twice, and sometimes
long after their month. Reports are de-duplicated on the whole row across
micro-batches and restarts (see ``cadenza.streaming.deltas``; a re-delivered
copy carries its original arrival time, so it is looked up among the
reports that arrived on that day); each batch is merged into one totals table
stored by month (``cadenza.streaming.totals``).

Two readings of the same totals:

* ``ingested_totals``: every report counts, however late (the history used
  for statements).
* ``on_time_totals``: reports that arrived before the month's grace period
  ended (first of next month + 30 days, 00:00 UTC) make the month's plays;
  later ones are set aside in a separate late-row table and only counted.

A month is finished once the latest arrival seen has passed its grace
deadline. Its on-time totals are then written to ``finished_months``, and
written again only if a later batch still changes the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.months import grace_deadline
from cadenza.schemas import SCHEMAS
from cadenza.sources.tables import path_exists
from cadenza.streaming.deltas import read_deltas, run_incremental_stream, write_batch_delta
from cadenza.streaming.totals import merge_totals, month_totals

LOG_COLUMNS = ("song_id", "play_count", "month", "logged_at")

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType(), True),
        T.StructField("plays", T.LongType(), True),
        T.StructField("reports", T.LongType(), True),
        T.StructField("on_time_plays", T.LongType(), True),
        T.StructField("on_time_rows", T.LongType(), True),
        T.StructField("late_rows", T.LongType(), True),
        T.StructField("last_logged_at", T.TimestampType(), True),
        T.StructField("month", T.DateType(), True),
    ]
)

FINISHED_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType(), True),
        T.StructField("plays", T.LongType(), True),
        T.StructField("late_rows", T.LongType(), True),
        T.StructField("reports", T.LongType(), True),
        T.StructField("month", T.DateType(), True),
    ]
)

LATE_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType(), True),
        T.StructField("play_count", T.LongType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
        T.StructField("month", T.DateType(), True),
    ]
)


def _paths(out_root: str) -> dict[str, str]:
    root = out_root.rstrip("/")
    return {
        "totals": f"{root}/play_totals",
        "finished": f"{root}/finished_months",
        "late": f"{root}/late_play_reports",
    }


def batch_delta(rows: DataFrame) -> DataFrame:
    """One micro-batch of new, distinct reports as one delta row per (song, month)."""
    late = F.col("logged_at") >= grace_deadline("month")
    return rows.groupBy("song_id", "month").agg(
        F.sum("play_count").cast("bigint").alias("plays"),
        F.count(F.lit(1)).cast("bigint").alias("reports"),
        F.sum(F.when(~late, F.col("play_count")).otherwise(F.lit(0))).cast("bigint").alias("on_time_plays"),
        F.count_if(~late).cast("bigint").alias("on_time_rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.max("logged_at").alias("last_logged_at"),
    )


def ingest_play_reports(
    spark: SparkSession,
    source_path: str,
    out_root: str,
    files_per_batch: int | None = None,
) -> None:
    """Run the ingestion stream over every report file available under ``source_path``.

    Merges each batch into the totals of the months it touches and writes,
    separately, the reports that missed their month's grace period; at the end
    the months that are finished are written out. Safe to rerun: the
    checkpoint under ``out_root`` resumes after the last committed batch.
    """
    paths = _paths(out_root)

    def on_new_rows(rows: DataFrame, batch_id: int) -> None:
        sums = ["plays", "reports", "on_time_plays", "on_time_rows", "late_rows"]
        merge_totals(batch_delta(rows), paths["totals"], batch_id, ["song_id", "month"], sums, ["last_logged_at"])
        late = rows.where(F.col("logged_at") >= grace_deadline("month"))
        write_batch_delta(
            late.select("song_id", "play_count", "logged_at", "month"), paths["late"], batch_id, cluster=False
        )

    run_incremental_stream(
        spark, source_path, SCHEMAS["song_logs"], LOG_COLUMNS, "logged_at", out_root, on_new_rows, files_per_batch
    )
    write_finished_months(spark, out_root)


def _totals(spark: SparkSession, out_root: str) -> DataFrame:
    return month_totals(spark, _paths(out_root)["totals"], TOTALS_SCHEMA)


def ingested_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Plays, distinct reports and latest arrival per (song, month), late reports included."""
    return _totals(spark, out_root).select("song_id", "month", "plays", "reports", "last_logged_at")


def on_time_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Per (song, month) with an on-time report: on-time plays and the number of late reports set aside."""
    totals = _totals(spark, out_root).where(F.col("on_time_rows") > 0)
    return totals.select("song_id", "month", F.col("on_time_plays").alias("plays"), "late_rows")


def write_finished_months(spark: SparkSession, out_root: str) -> None:
    """Write the on-time totals of every month that has finished or changed since it was last written."""
    path = _paths(out_root)["finished"]
    totals = _totals(spark, out_root)
    months = totals.groupBy("month").agg(F.sum("reports").alias("reports"), F.max("last_logged_at").alias("seen")).collect()
    seen = max((r.seen for r in months if r.seen), default=None)
    written = {}
    if path_exists(spark, path):
        written = {r.month: r.reports for r in finished_months(spark, out_root).groupBy("month").agg(F.sum("reports").alias("reports")).collect()}
    changed = [r.month for r in months if r.month and written.get(r.month) != r.reports]
    finished = totals.where(F.col("month").isin(changed) & (grace_deadline("month") <= F.lit(seen)))
    (
        finished.select("song_id", F.col("on_time_plays").alias("plays"), "late_rows", "reports", "month")
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def finished_months(spark: SparkSession, out_root: str) -> DataFrame:
    """On-time plays, late reports and all reports per song of the months whose grace period has passed."""
    return spark.read.schema(FINISHED_SCHEMA).parquet(_paths(out_root)["finished"])


def late_reports(spark: SparkSession, out_root: str) -> DataFrame:
    """The reports set aside because they missed their month's grace period."""
    return read_deltas(spark, _paths(out_root)["late"], LATE_SCHEMA)
