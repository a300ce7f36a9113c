"""Play totals from deliveries that may repeat a report for a limited time.

A feed may deliver a report again, but copies that come more than EXPIRY_DAYS
after the report was logged are expired and never count. So a report matters
only until its last possible copy. Counted reports are filed by the month in
which they were logged (``seen``, see ``cadenza.streaming.deltas``), and a batch
looks only at the months of its own unexpired rows. A month of ``seen`` is
therefore forgotten by itself EXPIRY_DAYS after its end: nothing reads it any
more, and a lifecycle rule of the storage may drop it. Rows that come out of
order still find their copies, as long as the month is there.

Expired rows and reports that missed their month's grace period go to tables
of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.months import grace_deadline
from cadenza.schemas import RECORD_SCHEMAS
from cadenza.streaming.deltas import run_incremental_stream, write_batch_delta
from cadenza.streaming.totals import merge_totals, month_totals

EXPIRY_DAYS = 30
REPORT = ["song_id", "play_count", "month", "logged_at"]
COUNTS = ["plays", "late_rows", "expired_rows"]
TOTALS_SCHEMA = T.StructType(
    [T.StructField("song_id", T.StringType()), T.StructField("month", T.DateType()), *(T.StructField(c, T.LongType()) for c in COUNTS)]
)


def _folder(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/{name}"


def _expired() -> F.Column:
    allowed = F.col("logged_at") + F.make_dt_interval(hours=F.lit(24 * EXPIRY_DAYS))
    return F.coalesce(F.col("delivered_at") > allowed, F.lit(False))


def stream_deliveries(spark: SparkSession, source_path: str, out_root: str, files_per_batch: int | None = None) -> None:
    """Add all new deliveries to the tables under ``out_root``, in whatever order their files come.

    Merges each batch into ``totals`` (by month) and writes ``late`` (reports
    after their grace period) and ``expired`` (rows that never count) in one
    folder per batch, which a repeated batch replaces.
    """
    on_time = F.coalesce(F.col("logged_at") < grace_deadline("month"), F.lit(False))
    none = F.lit(0).cast("long")

    def unexpired(batch: DataFrame, batch_id: int) -> DataFrame:
        write_batch_delta(batch.where(_expired()), _folder(out_root, "expired"), batch_id, cluster=False)
        return batch.where(~_expired())

    def add(reports: DataFrame, batch_id: int) -> None:
        late = reports.where(~on_time).select(*REPORT)
        write_batch_delta(late, _folder(out_root, "late"), batch_id, cluster=False)
        expired = spark.read.schema(RECORD_SCHEMAS["play_deliveries"]).parquet(f"{_folder(out_root, 'expired')}/batch_id={batch_id}")
        rows = reports.select(
            "song_id", "month", F.when(on_time, F.col("play_count")).otherwise(0).alias("plays"), (~on_time).cast("long").alias("late_rows"), none.alias("expired_rows")
        ).unionByName(expired.select("song_id", "month", none.alias("plays"), none.alias("late_rows"), F.lit(1).cast("long").alias("expired_rows")))
        changes = rows.groupBy("song_id", "month").agg(*(F.sum(c).alias(c) for c in COUNTS))
        merge_totals(changes, _folder(out_root, "totals"), batch_id, ["song_id", "month"], COUNTS)

    run_incremental_stream(
        spark, source_path, RECORD_SCHEMAS["play_deliveries"], REPORT, "logged_at", out_root, add, files_per_batch, unexpired
    )


def delivered_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """On-time plays, late reports and expired rows per song and month."""
    return month_totals(spark, _folder(out_root, "totals"), TOTALS_SCHEMA)
