"""Data-quality jobs: declared constraints and the ways real feeds go wrong.

Keys, references and column rules are checked as declared in
``cadenza.schemas``. The other jobs measure repeated or late play reports,
repeated close runs, unpaid episodes and clashing emails or label names.
Each ``*_SQL`` constant states the job's result in plain SQL over the
tables as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import analytics, integrity
from cadenza.sources.tables import Tables


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by two or more rows, or with a null part, in every keyed table."""
    return integrity.primary_key_violations(Tables(spark, root))


def _pk_sql(table: str, key: list[str]) -> str:
    text = " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in key)
    nulls = " OR ".join(f"{c} IS NULL" for c in key)
    cols = ", ".join(key)
    return (
        f"SELECT '{table}' AS table_name, {text} AS key_value, COUNT(*) AS n FROM {table} "
        f"GROUP BY {cols} HAVING COUNT(*) > 1 OR bool_or({nulls})"
    )


def _pk_union() -> str:
    from cadenza.schemas import PRIMARY_KEYS

    return "\nUNION ALL\n".join(_pk_sql(t, list(k)) for t, k in PRIMARY_KEYS.items())


PRIMARY_KEY_VIOLATIONS_SQL = _pk_union()


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Reference values that point at no parent row."""
    return integrity.foreign_key_orphans(Tables(spark, root))


FOREIGN_KEY_ORPHANS_SQL = """
WITH refs AS (
    SELECT 'artists' AS table_name, 'label_id' AS column_name, label_id AS value FROM artists
        WHERE label_id IS NOT NULL AND label_id NOT IN (SELECT earner_id FROM record_labels)
    UNION ALL SELECT 'songs', 'album_id', album_id FROM songs
        WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM albums)
    UNION ALL SELECT 'sings', 'artist_id', artist_id FROM sings
        WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists)
    UNION ALL SELECT 'sings', 'song_id', song_id FROM sings
        WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs)
    UNION ALL SELECT 'collaborates', 'main_artist_id', main_artist_id FROM collaborates
        WHERE main_artist_id IS NOT NULL AND main_artist_id NOT IN (SELECT artist_id FROM artists)
    UNION ALL SELECT 'collaborates', 'guest_artist_id', guest_artist_id FROM collaborates
        WHERE guest_artist_id IS NOT NULL AND guest_artist_id NOT IN (SELECT artist_id FROM artists)
    UNION ALL SELECT 'collaborates', 'song_id', song_id FROM collaborates
        WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs)
    UNION ALL SELECT 'runs', 'host_id', host_id FROM runs
        WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT earner_id FROM podcast_hosts)
    UNION ALL SELECT 'ledger_entries', 'party_id', party_id FROM ledger_entries
        WHERE ledger = 'pays' AND party_id IS NOT NULL
          AND party_id NOT IN (SELECT earner_id FROM record_labels)
          AND party_id NOT IN (SELECT earner_id FROM podcast_hosts)
    UNION ALL SELECT 'ledger_entries', 'party_id', party_id FROM ledger_entries
        WHERE ledger = 'pays_artists' AND party_id IS NOT NULL
          AND party_id NOT IN (SELECT artist_id FROM artists))
SELECT table_name, column_name, value, COUNT(*) AS n FROM refs GROUP BY 1, 2, 3
"""


def column_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each column's not-null and length rules, for every table."""
    return integrity.column_rule_violations(Tables(spark, root))


def _column_rules_sql() -> str:
    from cadenza.schemas import NULLABLE, SCHEMAS, max_length, string_columns

    parts = []
    for table, schema in SCHEMAS.items():
        for field in schema.fields:
            if field.name not in NULLABLE.get(table, frozenset()):
                parts.append(
                    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, 'not_null' AS rule, "
                    f"COUNT(*) FILTER (WHERE {field.name} IS NULL) AS n FROM {table}"
                )
        for name in string_columns(table):
            parts.append(
                f"SELECT '{table}', '{name}', 'max_length', "
                f"COUNT(*) FILTER (WHERE length({name}) > {max_length(table, name)}) FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_RULE_VIOLATIONS_SQL = _column_rules_sql()


def repeated_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per month: rows, distinct rows, repeated copies and the plays those copies would add twice."""
    return analytics.repeated_log_rows(Tables(spark, root)["song_logs"])


REPEATED_LOG_ROWS_SQL = """
WITH c AS (SELECT song_id, play_count, month, logged_at, COUNT(*) AS copies FROM song_logs GROUP BY ALL)
SELECT month, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       CAST(SUM(copies - 1) AS BIGINT) AS extra_rows, CAST(SUM((copies - 1) * play_count) AS BIGINT) AS extra_plays
FROM c GROUP BY month
"""


def late_log_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Royalty each label is still owed from play reports that missed their month's grace period."""
    t = Tables(spark, root)
    return analytics.late_log_adjustments(t["song_logs"], t["songs"], t["sings"], t["artists"], t["record_labels"])


LATE_LOG_ADJUSTMENTS_SQL = """
WITH late AS (
    SELECT song_id, month, SUM(play_count) AS plays
    FROM (SELECT DISTINCT song_id, play_count, month, logged_at FROM song_logs)
    WHERE logged_at >= CAST(month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
    GROUP BY 1, 2)
SELECT a.label_id AS earner_id, l.month, CAST(SUM(l.plays) AS BIGINT) AS late_plays,
       CAST(SUM(s.royalty_rate * l.plays) AS DECIMAL(18,2)) AS amount
FROM late l
JOIN songs s ON s.song_id = l.song_id
JOIN sings g ON g.song_id = l.song_id
JOIN (SELECT DISTINCT artist_id, label_id FROM artists) a ON a.artist_id = g.artist_id
WHERE a.label_id IN (SELECT earner_id FROM record_labels)
GROUP BY 1, 2
"""


def repeated_close_postings(spark: SparkSession, root: str) -> DataFrame:
    """Ledger groups posted by more than one close run."""
    return analytics.repeated_close_postings(Tables(spark, root)["ledger_entries"])


REPEATED_CLOSE_POSTINGS_SQL = """
WITH e AS (SELECT DISTINCT entry_id, ledger, party_id, month, amount, run_id FROM ledger_entries),
r AS (SELECT ledger, party_id, month, run_id, COUNT(*) AS entries, SUM(amount) AS amount FROM e GROUP BY ALL)
SELECT ledger, party_id, month, COUNT(*) AS runs, CAST(SUM(entries) AS BIGINT) AS entries,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total, CAST(MAX(amount) AS DECIMAL(18,2)) AS largest_run
FROM r GROUP BY ledger, party_id, month HAVING COUNT(*) >= 2
"""


def unpaid_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes whose podcast has no known host, so no close pays for them."""
    t = Tables(spark, root)
    return analytics.unpaid_episodes(t["podcast_episodes"], t["runs"], t["podcast_hosts"])


UNPAID_EPISODES_SQL = """
SELECT e.episode_id, e.podcast_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM runs r WHERE r.podcast_id = e.podcast_id) THEN 'no_host'
            ELSE 'unknown_host' END AS reason
FROM podcast_episodes e
WHERE NOT EXISTS (
    SELECT 1 FROM runs r JOIN podcast_hosts h ON h.earner_id = r.host_id WHERE r.podcast_id = e.podcast_id)
"""


def duplicate_subscriber_emails(spark: SparkSession, root: str) -> DataFrame:
    """Emails shared by several subscribers after trimming and ignoring case."""
    return analytics.duplicate_subscriber_emails(Tables(spark, root)["users"])


DUPLICATE_SUBSCRIBER_EMAILS_SQL = """
WITH u AS (SELECT DISTINCT user_id, lower(trim(email)) AS email_normal, is_active FROM users)
SELECT email_normal, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT CASE WHEN is_active THEN user_id END) AS active_users
FROM u GROUP BY 1 HAVING COUNT(DISTINCT user_id) >= 2
"""


def label_name_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Label names that collide when case and trailing spaces are ignored."""
    return analytics.label_name_clashes(Tables(spark, root)["record_labels"])


LABEL_NAME_CLASHES_SQL = """
SELECT lower(rtrim(name, ' ')) AS name_normal, COUNT(DISTINCT earner_id) AS labels
FROM record_labels GROUP BY 1 HAVING COUNT(DISTINCT earner_id) >= 2
"""


def unmatched_play_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per month, logged plays of song IDs the catalogue does not hold, which no royalty pays."""
    t = Tables(spark, root)
    return analytics.unmatched_play_reports(t["song_logs"], t["songs"])


UNMATCHED_PLAY_REPORTS_SQL = """
WITH p AS (
    SELECT song_id, month, COUNT(*) AS reports, SUM(play_count) AS plays
    FROM (SELECT DISTINCT song_id, play_count, month, logged_at FROM song_logs) GROUP BY 1, 2),
f AS (SELECT p.*, p.song_id NOT IN (SELECT song_id FROM songs) AS unknown FROM p)
SELECT month, COUNT(*) FILTER (WHERE unknown) AS songs,
       CAST(COALESCE(SUM(reports) FILTER (WHERE unknown), 0) AS BIGINT) AS reports,
       CAST(COALESCE(SUM(plays) FILTER (WHERE unknown), 0) AS BIGINT) AS plays,
       ROUND(CAST(COALESCE(SUM(plays) FILTER (WHERE unknown), 0) AS DOUBLE) / SUM(plays), 6) AS share_of_plays
FROM f GROUP BY month HAVING COUNT(*) FILTER (WHERE unknown) > 0
"""
