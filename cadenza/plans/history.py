"""History jobs: statements, charts, running totals, collaboration and estimates.

Each ``*_SQL`` constant states the job's result in plain SQL over the tables
as views; the tests compare the two. Jobs whose result is an estimate or a
forecast have no SQL; their tests check error bounds or a brute-force fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import analytics, graph
from cadenza.sources.tables import Tables

_DISTINCT_LOGS = "(SELECT DISTINCT song_id, play_count, month, logged_at FROM song_logs)"
_SONG_MONTH_PLAYS = f"(SELECT song_id, month, SUM(play_count) AS plays FROM {_DISTINCT_LOGS} GROUP BY 1, 2)"


def artist_statement_history(spark: SparkSession, root: str) -> DataFrame:
    """Per artist and month: main-artist plays and the artist's share of logged royalties."""
    t = Tables(spark, root)
    return analytics.artist_statement_history(t["artists"], t["sings"], t["songs"], t["collaborates"], t["song_logs"])


ARTIST_STATEMENT_HISTORY_SQL = f"""
WITH lines AS (
    SELECT g.artist_id, g.song_id, p.month, p.plays, CAST(s.royalty_rate * p.plays AS DECIMAL(18,2)) AS amount
    FROM (SELECT DISTINCT artist_id, song_id FROM sings) g
    JOIN (SELECT DISTINCT artist_id FROM artists) a ON a.artist_id = g.artist_id
    JOIN songs s ON s.song_id = g.song_id
    JOIN {_SONG_MONTH_PLAYS} p ON p.song_id = g.song_id),
guests AS (
    SELECT DISTINCT main_artist_id AS artist_id, song_id, guest_artist_id AS payee_id
    FROM collaborates WHERE guest_artist_id <> main_artist_id),
pools AS (
    SELECT l.*, CAST(ROUND(l.amount * 0.70, 2) * 100 AS BIGINT) AS pool,
           1 + (SELECT COUNT(*) FROM guests g WHERE g.artist_id = l.artist_id AND g.song_id = l.song_id) AS n
    FROM lines l),
shares AS (
    SELECT artist_id AS payee_id, month, plays AS main_plays, pool // n + pool - n * (pool // n) AS cents FROM pools
    UNION ALL
    SELECT g.payee_id, p.month, 0, p.pool // p.n FROM pools p
    JOIN guests g ON g.artist_id = p.artist_id AND g.song_id = p.song_id)
SELECT payee_id AS artist_id, month, CAST(SUM(main_plays) AS BIGINT) AS main_plays,
       CAST(SUM(cents) / 100.0 AS DECIMAL(18,2)) AS amount
FROM shares GROUP BY 1, 2
"""


def label_statement_history(spark: SparkSession, root: str) -> DataFrame:
    """Per label and month: logged plays, gross royalty, artist shares and what the label keeps."""
    t = Tables(spark, root)
    return analytics.label_statement_history(t["record_labels"], t["artists"], t["sings"], t["songs"], t["song_logs"])


LABEL_STATEMENT_HISTORY_SQL = f"""
WITH lines AS (
    SELECT a.label_id, p.month, p.plays, CAST(s.royalty_rate * p.plays AS DECIMAL(18,2)) AS amount
    FROM (SELECT DISTINCT artist_id, song_id FROM sings) g
    JOIN (SELECT DISTINCT artist_id, label_id FROM artists) a ON a.artist_id = g.artist_id
    JOIN songs s ON s.song_id = g.song_id
    JOIN {_SONG_MONTH_PLAYS} p ON p.song_id = g.song_id
    WHERE a.label_id IN (SELECT earner_id FROM record_labels))
SELECT label_id AS earner_id, month, CAST(SUM(plays) AS BIGINT) AS plays,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS gross,
       CAST(SUM(ROUND(amount * 0.70, 2)) AS DECIMAL(18,2)) AS artist_shares,
       CAST(SUM(amount) - SUM(ROUND(amount * 0.70, 2)) AS DECIMAL(18,2)) AS kept
FROM lines GROUP BY 1, 2
"""


def reconcile_payments_with_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per label or artist and month: what was paid, what the logged plays owe, and the difference."""
    t = Tables(spark, root).without_repeats(("record_labels", "artists", "sings", "songs", "collaborates"))
    labels = analytics.label_statement_history(t["record_labels"], t["artists"], t["sings"], t["songs"], t["song_logs"])
    artists = analytics.artist_statement_history(t["artists"], t["sings"], t["songs"], t["collaborates"], t["song_logs"])
    return analytics.reconcile_payments(
        t["ledger_entries"],
        t["record_labels"],
        labels.select(F.col("earner_id").alias("party_id"), "month", F.col("gross").alias("owed")),
        artists.select(F.col("artist_id").alias("party_id"), "month", F.col("amount").alias("owed")),
    )


RECONCILE_PAYMENTS_WITH_PLAYS_SQL = f"""
WITH record_labels AS (SELECT DISTINCT * FROM record_labels), songs AS (SELECT DISTINCT * FROM songs),
label_owed AS ({LABEL_STATEMENT_HISTORY_SQL}),
artist_owed AS ({ARTIST_STATEMENT_HISTORY_SQL}),
owed AS (
    SELECT 'pays' AS ledger, earner_id AS party_id, month, gross AS owed FROM label_owed WHERE gross <> 0
    UNION ALL SELECT 'pays_artists', artist_id, month, amount FROM artist_owed WHERE amount <> 0),
paid AS (
    SELECT ledger, party_id, month, SUM(amount) AS paid
    FROM (SELECT DISTINCT entry_id, ledger, party_id, month, amount FROM ledger_entries)
    WHERE ledger = 'pays' AND party_id IN (SELECT earner_id FROM record_labels)
       OR ledger = 'pays_artists' AND party_id IS NOT NULL
    GROUP BY ledger, party_id, month)
SELECT ledger, party_id, month, CAST(COALESCE(paid, 0) AS DECIMAL(18,2)) AS paid, CAST(COALESCE(owed, 0) AS DECIMAL(18,2)) AS owed,
       CAST(COALESCE(paid, 0) - COALESCE(owed, 0) AS DECIMAL(18,2)) AS difference
FROM paid FULL JOIN owed USING (ledger, party_id, month)
"""


def monthly_song_chart(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """The most played catalogue songs of each month."""
    t = Tables(spark, root)
    return analytics.monthly_song_chart(t["song_logs"], t["songs"], size)


MONTHLY_SONG_CHART_SQL = f"""
WITH p AS (SELECT * FROM {_SONG_MONTH_PLAYS} WHERE song_id IN (SELECT song_id FROM songs)),
r AS (SELECT month, song_id, plays,
             ROW_NUMBER() OVER (PARTITION BY month ORDER BY plays DESC, song_id COLLATE "C" ASC) AS position FROM p)
SELECT r.month, CAST(r.position AS INTEGER) AS position, r.song_id, s.title, CAST(r.plays AS BIGINT) AS plays
FROM r JOIN songs s ON s.song_id = r.song_id WHERE r.position <= 10
"""


def payee_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each payee's monthly payments and the running total paid so far."""
    return analytics.payee_running_totals(Tables(spark, root)["ledger_entries"])


PAYEE_RUNNING_TOTALS_SQL = """
WITH m AS (
    SELECT ledger, party_id, month, SUM(amount) AS amount
    FROM (SELECT DISTINCT entry_id, ledger, party_id, month, amount FROM ledger_entries)
    WHERE ledger IN ('pays', 'pays_artists') AND party_id IS NOT NULL
    GROUP BY ALL)
SELECT ledger, party_id, month, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(SUM(amount) OVER (PARTITION BY ledger, party_id ORDER BY month) AS DECIMAL(18,2)) AS to_date
FROM m
"""


def collaborator_counts(spark: SparkSession, root: str) -> DataFrame:
    """For each artist, distinct other artists worked with and distinct songs of those credits."""
    t = Tables(spark, root)
    return analytics.collaborator_counts(t["artists"], t["collaborates"])


COLLABORATOR_COUNTS_SQL = """
WITH sides AS (
    SELECT main_artist_id AS artist_id, guest_artist_id AS other_id, song_id FROM collaborates
    UNION ALL SELECT guest_artist_id, main_artist_id, song_id FROM collaborates),
c AS (SELECT artist_id, COUNT(DISTINCT CASE WHEN other_id <> artist_id THEN other_id END) AS collaborators,
             COUNT(DISTINCT song_id) AS songs FROM sides GROUP BY 1)
SELECT a.artist_id, COALESCE(c.collaborators, 0) AS collaborators, COALESCE(c.songs, 0) AS songs
FROM (SELECT DISTINCT artist_id FROM artists) a LEFT JOIN c ON c.artist_id = a.artist_id
"""


def collaboration_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of artists connected, directly or through others, by shared songs."""
    t = Tables(spark, root)
    return graph.collaboration_clusters(t["artists"], t["collaborates"], t["sings"])


def approx_distinct_songs_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct songs with play reports per month."""
    return analytics.approx_distinct_songs_by_month(Tables(spark, root)["song_logs"])


def approx_monthly_play_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-song monthly plays."""
    return analytics.approx_monthly_play_quantiles(Tables(spark, root)["song_logs"])


def forecast_song_plays(spark: SparkSession, root: str, history_months: int | None = None) -> DataFrame:
    """Next month's plays per song from its monthly trend, over all months or the last ``history_months``, with the royalty to accrue."""
    t = Tables(spark, root)
    return analytics.forecast_song_plays(t["song_logs"], t["songs"], history_months)


def suspicious_play_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Songs and months whose plays jump far above the song's usual level."""
    t = Tables(spark, root)
    return analytics.suspicious_play_spikes(t["song_logs"], t["songs"])


SUSPICIOUS_PLAY_SPIKES_SQL = f"""
WITH plays AS (SELECT p.*, s.royalty_rate FROM {_SONG_MONTH_PLAYS} p JOIN songs s ON s.song_id = p.song_id),
usual AS (
    SELECT a.song_id, a.month, COUNT(*) AS months, MEDIAN(b.plays) AS usual_plays
    FROM plays a JOIN plays b ON b.song_id = a.song_id AND b.month < a.month AND b.month >= a.month - INTERVAL 12 MONTH
    GROUP BY 1, 2)
SELECT p.song_id, p.month, CAST(p.plays AS BIGINT) AS plays, u.usual_plays, CAST(p.royalty_rate * p.plays AS DECIMAL(18,2)) AS royalty
FROM plays p JOIN usual u ON u.song_id = p.song_id AND u.month = p.month
WHERE u.months >= 6 AND p.plays > 10 * u.usual_plays
"""


def podcast_costs(spark: SparkSession, root: str) -> DataFrame:
    """What each podcast costs the service in host fees, against its listens."""
    t = Tables(spark, root)
    return analytics.podcast_costs(t["podcast_episodes"], t["runs"], t["podcast_hosts"])


PODCAST_COSTS_SQL = """
WITH pay AS (
    SELECT e.episode_id, SUM(h.flat_fee + h.ad_bonus * COALESCE(e.ad_count, 0)) AS amount
    FROM podcast_episodes e JOIN runs r ON r.podcast_id = e.podcast_id JOIN podcast_hosts h ON h.earner_id = r.host_id
    GROUP BY 1),
costs AS (
    SELECT e.podcast_id, COUNT(*) AS episodes, CAST(SUM(COALESCE(e.listen_count, 0)) AS BIGINT) AS listens,
           CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(18,2)) AS cost
    FROM podcast_episodes e LEFT JOIN pay p ON p.episode_id = e.episode_id GROUP BY 1)
SELECT *, CASE WHEN listens <> 0 THEN CAST(cost AS DOUBLE) / listens END AS cost_per_listen FROM costs
"""
