"""Streaming ledger balances from posted entries.

Postings can be delivered more than once; an entry_id ingested by any
earlier micro-batch (or before a restart) is dropped (see
``cadenza.streaming.deltas``; a copy carries its original posting time, so
it is looked up among the entries posted that day). Each batch is merged
into the balances — amount, entries and latest posting time per ledger, party
and month — of the months it posts to (``cadenza.streaming.totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.money import money_sum
from cadenza.schemas import MONEY, SCHEMAS
from cadenza.streaming.deltas import run_incremental_stream
from cadenza.streaming.totals import merge_totals, month_totals

BALANCES_SCHEMA = T.StructType(
    [
        T.StructField("ledger", T.StringType(), True),
        T.StructField("party_id", T.StringType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("entries", T.LongType(), True),
        T.StructField("last_posted_at", T.TimestampType(), True),
        T.StructField("month", T.DateType(), True),
    ]
)


def _paths(out_root: str) -> dict[str, str]:
    root = out_root.rstrip("/")
    return {"balances": f"{root}/ledger_balances"}


def batch_delta(entries: DataFrame) -> DataFrame:
    """New, distinct entries of one micro-batch as one delta per (ledger, party, month)."""
    return entries.groupBy("ledger", "party_id", "month").agg(
        money_sum("amount").alias("amount"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.max("posted_at").alias("last_posted_at"),
    )


def stream_ledger_postings(
    spark: SparkSession,
    source_path: str,
    out_root: str,
    files_per_batch: int | None = None,
) -> None:
    """Run the balance stream over every posting file available under ``source_path``."""
    paths = _paths(out_root)

    def on_new_rows(entries: DataFrame, batch_id: int) -> None:
        merge_totals(batch_delta(entries), paths["balances"], batch_id, ["ledger", "party_id", "month"], ["amount", "entries"], ["last_posted_at"])

    run_incremental_stream(
        spark, source_path, SCHEMAS["ledger_entries"], ["entry_id"], "posted_at", out_root, on_new_rows, files_per_batch
    )


def ledger_balances(spark: SparkSession, out_root: str) -> DataFrame:
    """Current balance per (ledger, party, month): amount, entries and latest posting time."""
    balances = month_totals(spark, _paths(out_root)["balances"], BALANCES_SCHEMA)
    return balances.select("ledger", "party_id", "month", "amount", "entries", "last_posted_at")
