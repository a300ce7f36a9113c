"""Streaming jobs over a folder of tables: play totals and ledger balances.

Each job runs its stream over everything available (files already in the
table and any added since the last run), then returns the resulting table.
Outputs and the stream checkpoint live under ``out_root``; by default a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.session import new_work_dir
from cadenza.sources.tables import table_path
from cadenza.streaming import deliveries, ledger, play_logs


def ingest_song_logs(spark: SparkSession, root: str, out_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Partial play reports in, one total per song and month out (late reports included)."""
    out_root = out_root or new_work_dir(spark, "play-totals")
    play_logs.ingest_play_reports(spark, table_path(root, "song_logs"), out_root, files_per_batch)
    return play_logs.ingested_totals(spark, out_root)


def stream_song_play_totals(spark: SparkSession, root: str, out_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """On-time plays per song and month, with the late reports set aside and counted."""
    out_root = out_root or new_work_dir(spark, "play-totals")
    play_logs.ingest_play_reports(spark, table_path(root, "song_logs"), out_root, files_per_batch)
    return play_logs.on_time_totals(spark, out_root)


def stream_song_play_totals_watermarked(spark: SparkSession, root: str, out_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Play totals per song and month from deliveries, whose copies are recognised for 30 days."""
    out_root = out_root or new_work_dir(spark, "delivered-totals")
    deliveries.stream_deliveries(spark, table_path(root, "play_deliveries"), out_root, files_per_batch)
    return deliveries.delivered_totals(spark, out_root)


def stream_ledger_balances(spark: SparkSession, root: str, out_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ledger amount, entries and latest posting per party and month, re-deliveries counted once."""
    out_root = out_root or new_work_dir(spark, "ledger-balances")
    ledger.stream_ledger_postings(spark, table_path(root, "ledger_entries"), out_root, files_per_batch)
    return ledger.ledger_balances(spark, out_root)


_DISTINCT_LOGS = "(SELECT DISTINCT song_id, play_count, month, logged_at FROM song_logs)"

INGEST_SONG_LOGS_SQL = f"""
SELECT song_id, month, CAST(SUM(play_count) AS BIGINT) AS plays, COUNT(*) AS reports, MAX(logged_at) AS last_logged_at
FROM {_DISTINCT_LOGS} GROUP BY song_id, month
"""

STREAM_SONG_PLAY_TOTALS_SQL = f"""
WITH r AS (
    SELECT *, logged_at < CAST(month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS on_time
    FROM {_DISTINCT_LOGS})
SELECT song_id, month, CAST(SUM(CASE WHEN on_time THEN play_count ELSE 0 END) AS BIGINT) AS plays,
       COUNT(*) FILTER (WHERE NOT on_time) AS late_rows
FROM r GROUP BY song_id, month HAVING COUNT(*) FILTER (WHERE on_time) > 0
"""

STREAM_SONG_PLAY_TOTALS_WATERMARKED_SQL = """
WITH d AS (SELECT *, COALESCE(delivered_at > logged_at + INTERVAL 720 HOUR, FALSE) AS expired FROM play_deliveries),
reports AS (
    SELECT DISTINCT song_id, play_count, month, logged_at,
           COALESCE(logged_at < CAST(month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP) AT TIME ZONE 'UTC', FALSE) AS on_time
    FROM d WHERE NOT expired),
parts AS (
    SELECT song_id, month, CASE WHEN on_time THEN play_count ELSE 0 END AS plays, CASE WHEN on_time THEN 0 ELSE 1 END AS late, 0 AS expired
    FROM reports
    UNION ALL SELECT song_id, month, 0, 0, 1 FROM d WHERE expired)
SELECT song_id, month, CAST(SUM(plays) AS BIGINT) AS plays, CAST(SUM(late) AS BIGINT) AS late_rows,
       CAST(SUM(expired) AS BIGINT) AS expired_rows
FROM parts GROUP BY song_id, month
"""

STREAM_LEDGER_BALANCES_SQL = """
SELECT ledger, party_id, month, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, COUNT(*) AS entries,
       MAX(posted_at) AS last_posted_at
FROM (SELECT DISTINCT entry_id, ledger, party_id, month, amount, posted_at FROM ledger_entries)
GROUP BY ledger, party_id, month
"""
