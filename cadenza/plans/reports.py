"""Report jobs: revenue and payments from the stored ledgers, play counts from the logs.

Each ``*_SQL`` constant states the job's result in plain SQL over the tables
as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import reports
from cadenza.sources.tables import Tables


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root)["ledger_entries"]


def service_revenue_total(spark: SparkSession, root: str) -> DataFrame:
    """Grand total of net service revenue."""
    return reports.service_revenue_total(_entries(spark, root))


_SERVICE_ENTRIES = "(SELECT DISTINCT entry_id, month, amount FROM ledger_entries WHERE ledger = 'service_revenue')"

SERVICE_REVENUE_TOTAL_SQL = f"SELECT CAST(SUM(amount) AS DECIMAL(18,2)) AS total FROM {_SERVICE_ENTRIES}"


def service_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Net service revenue per month."""
    return reports.service_revenue_monthly(_entries(spark, root))


SERVICE_REVENUE_MONTHLY_SQL = f"""
SELECT month, CAST(SUM(amount) AS DECIMAL(18,2)) AS total FROM {_SERVICE_ENTRIES} GROUP BY month
"""


def service_revenue_annual(spark: SparkSession, root: str) -> DataFrame:
    """Net service revenue per calendar year."""
    return reports.service_revenue_annual(_entries(spark, root))


SERVICE_REVENUE_ANNUAL_SQL = f"""
SELECT CAST(year(month) AS INTEGER) AS year, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM {_SERVICE_ENTRIES} GROUP BY 1
"""


def service_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Net service revenue as a total, per year and per month, in one result."""
    return reports.service_revenue_report(_entries(spark, root))


SERVICE_REVENUE_REPORT_SQL = f"""
SELECT 'total' AS grain, CAST(NULL AS INTEGER) AS year, CAST(NULL AS DATE) AS month,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total FROM {_SERVICE_ENTRIES}
UNION ALL
SELECT 'annual', CAST(year(month) AS INTEGER), NULL, CAST(SUM(amount) AS DECIMAL(18,2))
FROM {_SERVICE_ENTRIES} GROUP BY 2
UNION ALL
SELECT 'monthly', CAST(year(month) AS INTEGER), month, CAST(SUM(amount) AS DECIMAL(18,2))
FROM {_SERVICE_ENTRIES} GROUP BY 2, 3
"""


def _payments_sql(ledger: str, parties: str | None, key: str, grain: str) -> str:
    where = f"ledger = '{ledger}' AND party_id IS NOT NULL"
    if parties:
        where += f" AND party_id IN (SELECT earner_id FROM {parties})"
    source = f"(SELECT DISTINCT entry_id, party_id, month, amount FROM ledger_entries WHERE {where})"
    if grain == "total":
        return f"SELECT party_id AS {key}, CAST(SUM(amount) AS DECIMAL(18,2)) AS total FROM {source} GROUP BY 1"
    if grain == "annual":
        return (
            f"SELECT party_id AS {key}, CAST(year(month) AS INTEGER) AS year, "
            f"CAST(SUM(amount) AS DECIMAL(18,2)) AS total FROM {source} GROUP BY 1, 2"
        )
    return (
        f"SELECT party_id AS {key}, month, CAST(SUM(amount) AS DECIMAL(18,2)) AS total "
        f"FROM {source} GROUP BY 1, 2"
    )


def label_payments_total(spark: SparkSession, root: str) -> DataFrame:
    """Total paid to each record label."""
    t = Tables(spark, root)
    return reports.label_payments(t["ledger_entries"], t["record_labels"], "total")


def label_payments_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Paid to each record label per month."""
    t = Tables(spark, root)
    return reports.label_payments(t["ledger_entries"], t["record_labels"], "monthly")


def label_payments_annual(spark: SparkSession, root: str) -> DataFrame:
    """Paid to each record label per calendar year."""
    t = Tables(spark, root)
    return reports.label_payments(t["ledger_entries"], t["record_labels"], "annual")


def host_payments_total(spark: SparkSession, root: str) -> DataFrame:
    """Total paid to each podcast host."""
    t = Tables(spark, root)
    return reports.host_payments(t["ledger_entries"], t["podcast_hosts"], "total")


def host_payments_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Paid to each podcast host per month."""
    t = Tables(spark, root)
    return reports.host_payments(t["ledger_entries"], t["podcast_hosts"], "monthly")


def host_payments_annual(spark: SparkSession, root: str) -> DataFrame:
    """Paid to each podcast host per calendar year."""
    t = Tables(spark, root)
    return reports.host_payments(t["ledger_entries"], t["podcast_hosts"], "annual")


def artist_payments_total(spark: SparkSession, root: str) -> DataFrame:
    """Total paid to each artist, catalogued or not."""
    return reports.artist_payments(_entries(spark, root), "total")


def artist_payments_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Paid to each artist per month."""
    return reports.artist_payments(_entries(spark, root), "monthly")


def artist_payments_annual(spark: SparkSession, root: str) -> DataFrame:
    """Paid to each artist per calendar year."""
    return reports.artist_payments(_entries(spark, root), "annual")


LABEL_PAYMENTS_TOTAL_SQL = _payments_sql("pays", "record_labels", "earner_id", "total")
LABEL_PAYMENTS_MONTHLY_SQL = _payments_sql("pays", "record_labels", "earner_id", "monthly")
LABEL_PAYMENTS_ANNUAL_SQL = _payments_sql("pays", "record_labels", "earner_id", "annual")
HOST_PAYMENTS_TOTAL_SQL = _payments_sql("pays", "podcast_hosts", "earner_id", "total")
HOST_PAYMENTS_MONTHLY_SQL = _payments_sql("pays", "podcast_hosts", "earner_id", "monthly")
HOST_PAYMENTS_ANNUAL_SQL = _payments_sql("pays", "podcast_hosts", "earner_id", "annual")
ARTIST_PAYMENTS_TOTAL_SQL = _payments_sql("pays_artists", None, "artist_id", "total")
ARTIST_PAYMENTS_MONTHLY_SQL = _payments_sql("pays_artists", None, "artist_id", "monthly")
ARTIST_PAYMENTS_ANNUAL_SQL = _payments_sql("pays_artists", None, "artist_id", "annual")


def financial_report(spark: SparkSession, root: str) -> DataFrame:
    """Every financial report (service, labels, hosts, artists; total, annual, monthly) in one result."""
    t = Tables(spark, root)
    return reports.financial_report(t["ledger_entries"], t["record_labels"], t["podcast_hosts"])


FINANCIAL_REPORT_SQL = """
WITH e AS (SELECT DISTINCT entry_id, ledger, party_id, month, amount FROM ledger_entries),
tagged AS (
    SELECT 'service' AS party_type, CAST(NULL AS VARCHAR) AS party_id, month, amount FROM e WHERE ledger = 'service_revenue'
    UNION ALL SELECT 'label', party_id, month, amount FROM e
        WHERE ledger = 'pays' AND party_id IN (SELECT earner_id FROM record_labels)
    UNION ALL SELECT 'host', party_id, month, amount FROM e
        WHERE ledger = 'pays' AND party_id IN (SELECT earner_id FROM podcast_hosts)
    UNION ALL SELECT 'artist', party_id, month, amount FROM e WHERE ledger = 'pays_artists' AND party_id IS NOT NULL)
SELECT party_type, party_id, 'total' AS grain, CAST(NULL AS INTEGER) AS year, CAST(NULL AS DATE) AS month,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total FROM tagged GROUP BY 1, 2
UNION ALL
SELECT party_type, party_id, 'annual', CAST(year(month) AS INTEGER), NULL, CAST(SUM(amount) AS DECIMAL(18,2))
FROM tagged GROUP BY 1, 2, 4
UNION ALL
SELECT party_type, party_id, 'monthly', CAST(year(month) AS INTEGER), month, CAST(SUM(amount) AS DECIMAL(18,2))
FROM tagged GROUP BY 1, 2, 4, 5
"""


def song_plays_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Logged plays per song and month."""
    return reports.song_plays_monthly(Tables(spark, root)["song_logs"])


_DISTINCT_LOGS = "(SELECT DISTINCT song_id, play_count, month, logged_at FROM song_logs)"

SONG_PLAYS_MONTHLY_SQL = f"""
SELECT song_id, month, CAST(SUM(play_count) AS BIGINT) AS plays FROM {_DISTINCT_LOGS} GROUP BY 1, 2
"""


def artist_plays_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Logged plays per main artist and month."""
    t = Tables(spark, root)
    return reports.artist_plays_monthly(t["song_logs"], t["sings"])


ARTIST_PLAYS_MONTHLY_SQL = f"""
SELECT g.artist_id, l.month, CAST(SUM(l.play_count) AS BIGINT) AS plays
FROM {_DISTINCT_LOGS} l JOIN (SELECT DISTINCT artist_id, song_id FROM sings) g ON g.song_id = l.song_id
GROUP BY 1, 2
"""


def album_plays_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Logged plays per album and month."""
    t = Tables(spark, root)
    return reports.album_plays_monthly(t["song_logs"], t["songs"])


ALBUM_PLAYS_MONTHLY_SQL = f"""
SELECT s.album_id, l.month, CAST(SUM(l.play_count) AS BIGINT) AS plays
FROM {_DISTINCT_LOGS} l JOIN songs s ON s.song_id = l.song_id
GROUP BY 1, 2
"""
