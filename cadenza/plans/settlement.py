"""Settlement jobs over a folder of tables: what the month's close owes and collects.

Each job takes ``(spark, root)`` plus keyword parameters and returns a lazy
DataFrame. The open month of the play counters is 2025-01, so jobs that use
the counters default to it; jobs that replay a past month from the play
logs default to 2024-12. Each ``*_SQL`` constant states the same result in
plain SQL over the tables as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import services, settlement
from cadenza.operators.analytics import artist_payouts_from_plays, label_royalties_from_plays
from cadenza.operators.reports import song_plays_in_month
from cadenza.sources.tables import Tables

OPEN_MONTH = "2025-01-01"
PAST_MONTH = "2024-12-01"


def subscription_revenue(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """Fees collected from active subscribers for the month."""
    return settlement.subscription_revenue(Tables(spark, root)["users"], month)


SUBSCRIPTION_REVENUE_SQL = """
SELECT DATE '2025-01-01' AS month, CAST(COALESCE(SUM(monthly_fee), 0) AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT user_id, monthly_fee FROM users WHERE is_active)
"""


def host_payouts(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """Per host: flat fee per episode plus ad bonus per ad, over every episode of its podcasts."""
    t = Tables(spark, root)
    return settlement.host_payouts(t["podcast_episodes"], t["runs"], t["podcast_hosts"], month)


HOST_PAYOUTS_SQL = """
SELECT r.host_id AS earner_id, DATE '2025-01-01' AS month,
       CAST(SUM(h.flat_fee + h.ad_bonus * COALESCE(e.ad_count, 0)) AS DECIMAL(18,2)) AS amount
FROM podcast_episodes e
JOIN runs r ON r.podcast_id = e.podcast_id
JOIN podcast_hosts h ON h.earner_id = r.host_id
GROUP BY r.host_id
"""


def host_payouts_for_released_episodes(spark: SparkSession, root: str, month: str = PAST_MONTH) -> DataFrame:
    """Host payouts counting only episodes released in the month."""
    t = Tables(spark, root)
    episodes = settlement.released_in(t["podcast_episodes"], month)
    return settlement.host_payouts(episodes, t["runs"], t["podcast_hosts"], month)


HOST_PAYOUTS_FOR_RELEASED_EPISODES_SQL = """
SELECT r.host_id AS earner_id, DATE '2024-12-01' AS month,
       CAST(SUM(h.flat_fee + h.ad_bonus * COALESCE(e.ad_count, 0)) AS DECIMAL(18,2)) AS amount
FROM podcast_episodes e
JOIN runs r ON r.podcast_id = e.podcast_id
JOIN podcast_hosts h ON h.earner_id = r.host_id
WHERE e.release_date >= DATE '2024-12-01' AND e.release_date < DATE '2025-01-01'
GROUP BY r.host_id
"""


def deduct_host_payouts(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """The revenue deduction for this run's host payouts."""
    t = Tables(spark, root)
    return settlement.deduct_host_payouts(t["podcast_episodes"], t["runs"], t["podcast_hosts"], month)


DEDUCT_HOST_PAYOUTS_SQL = """
SELECT DATE '2025-01-01' AS month,
       CAST(-COALESCE(SUM(h.flat_fee + h.ad_bonus * COALESCE(e.ad_count, 0)), 0) AS DECIMAL(18,2)) AS amount
FROM podcast_episodes e
JOIN runs r ON r.podcast_id = e.podcast_id
JOIN podcast_hosts h ON h.earner_id = r.host_id
"""


def label_royalties(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """Royalties owed to every label from its artists' current play counters."""
    t = Tables(spark, root)
    return settlement.label_royalties(t["record_labels"], t["artists"], t["sings"], t["songs"], month)


LABEL_ROYALTIES_SQL = """
SELECT l.earner_id, DATE '2025-01-01' AS month,
       CAST(COALESCE((
           SELECT SUM(s.royalty_rate * s.current_plays)
           FROM (SELECT DISTINCT artist_id, label_id FROM artists) a
           JOIN sings g ON g.artist_id = a.artist_id
           JOIN songs s ON s.song_id = g.song_id
           WHERE a.label_id = l.earner_id), 0) AS DECIMAL(18,2)) AS amount
FROM record_labels l
"""


def deduct_label_payouts(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """The revenue deduction for this run's label royalties."""
    t = Tables(spark, root)
    return settlement.deduct_label_payouts(t["record_labels"], t["artists"], t["sings"], t["songs"], month)


DEDUCT_LABEL_PAYOUTS_SQL = """
SELECT DATE '2025-01-01' AS month,
       CAST(-COALESCE(SUM(s.royalty_rate * s.current_plays), 0) AS DECIMAL(18,2)) AS amount
FROM record_labels l
JOIN (SELECT DISTINCT artist_id, label_id FROM artists) a ON a.label_id = l.earner_id
JOIN sings g ON g.artist_id = a.artist_id
JOIN songs s ON s.song_id = g.song_id
"""


def royalty_lines(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """Royalty per song and main artist, the base of label royalties and artist shares."""
    t = Tables(spark, root)
    return settlement.royalty_lines(t["artists"], t["sings"], t["songs"], month).drop("plays")


ROYALTY_LINES_SQL = """
SELECT a.label_id, g.artist_id, g.song_id, DATE '2025-01-01' AS month,
       CAST(s.royalty_rate * s.current_plays AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT artist_id, song_id FROM sings) g
JOIN (SELECT DISTINCT artist_id, label_id FROM artists) a ON a.artist_id = g.artist_id
JOIN songs s ON s.song_id = g.song_id
"""

# Artist split in SQL: pools in integer cents, guests per (main artist, song).
_ARTIST_SPLIT_SQL = """
WITH lines AS ({lines}),
guests AS (
    SELECT DISTINCT main_artist_id AS artist_id, song_id, guest_artist_id AS payee_id
    FROM collaborates WHERE guest_artist_id <> main_artist_id),
pools AS (
    SELECT l.artist_id, l.song_id,
           CAST(ROUND(l.amount * 0.70, 2) * 100 AS BIGINT) AS pool,
           1 + (SELECT COUNT(*) FROM guests g WHERE g.artist_id = l.artist_id AND g.song_id = l.song_id) AS n
    FROM lines l),
shares AS (
    SELECT artist_id AS payee_id, pool // n + pool - n * (pool // n) AS cents FROM pools
    UNION ALL
    SELECT g.payee_id, p.pool // p.n AS cents
    FROM pools p JOIN guests g ON g.artist_id = p.artist_id AND g.song_id = p.song_id)
SELECT payee_id AS artist_id, DATE '{month}' AS month, CAST(SUM(cents) / 100.0 AS DECIMAL(18,2)) AS amount
FROM shares GROUP BY payee_id
"""


def artist_payouts(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """Artists' 70% share of each song's royalty, split equally between main artist and guests."""
    t = Tables(spark, root)
    return settlement.artist_payouts(t["artists"], t["sings"], t["songs"], t["collaborates"], month)


ARTIST_PAYOUTS_SQL = _ARTIST_SPLIT_SQL.format(
    month="2025-01-01",
    lines="""
    SELECT g.artist_id, g.song_id, CAST(s.royalty_rate * s.current_plays AS DECIMAL(18,2)) AS amount
    FROM (SELECT DISTINCT artist_id, song_id FROM sings) g
    JOIN (SELECT DISTINCT artist_id FROM artists) a ON a.artist_id = g.artist_id
    JOIN songs s ON s.song_id = g.song_id""",
)


def episode_payouts(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """What each host is owed per episode of the podcasts it runs."""
    t = Tables(spark, root)
    return settlement.episode_payouts(t["podcast_episodes"], t["runs"], t["podcast_hosts"], month)


EPISODE_PAYOUTS_SQL = """
SELECT r.host_id AS earner_id, e.episode_id, DATE '2025-01-01' AS month,
       CAST(h.flat_fee + h.ad_bonus * COALESCE(e.ad_count, 0) AS DECIMAL(18,2)) AS amount
FROM runs r
JOIN podcast_hosts h ON h.earner_id = r.host_id
JOIN podcast_episodes e ON e.podcast_id = r.podcast_id
"""


def label_royalties_from_logs(spark: SparkSession, root: str, month: str = PAST_MONTH) -> DataFrame:
    """Label royalties for a past month from that month's logged plays instead of the counters."""
    t = Tables(spark, root)
    plays = song_plays_in_month(t["song_logs"], month)
    return label_royalties_from_plays(t["record_labels"], t["artists"], t["sings"], t["songs"], plays, month)


_MONTH_PLAYS_SQL = """
SELECT song_id, SUM(play_count) AS plays
FROM (SELECT DISTINCT song_id, play_count, month, logged_at FROM song_logs WHERE month = DATE '{month}')
GROUP BY song_id
"""

LABEL_ROYALTIES_FROM_LOGS_SQL = f"""
WITH plays AS ({_MONTH_PLAYS_SQL.format(month="2024-12-01")}),
owed AS (
    SELECT a.label_id, SUM(s.royalty_rate * COALESCE(p.plays, 0)) AS owed
    FROM (SELECT DISTINCT artist_id, label_id FROM artists) a
    JOIN sings g ON g.artist_id = a.artist_id
    JOIN songs s ON s.song_id = g.song_id
    LEFT JOIN plays p ON p.song_id = s.song_id
    GROUP BY a.label_id)
SELECT l.earner_id, DATE '2024-12-01' AS month, CAST(COALESCE(o.owed, 0) AS DECIMAL(18,2)) AS amount
FROM record_labels l LEFT JOIN owed o ON o.label_id = l.earner_id
"""


def artist_payouts_from_logs(spark: SparkSession, root: str, month: str = PAST_MONTH) -> DataFrame:
    """Artists' shares for a past month from that month's logged plays."""
    t = Tables(spark, root)
    plays = song_plays_in_month(t["song_logs"], month)
    return artist_payouts_from_plays(t["artists"], t["sings"], t["songs"], t["collaborates"], plays, month)


ARTIST_PAYOUTS_FROM_LOGS_SQL = _ARTIST_SPLIT_SQL.format(
    month="2024-12-01",
    lines=f"""
    WITH plays AS ({_MONTH_PLAYS_SQL.format(month="2024-12-01")})
    SELECT g.artist_id, g.song_id, CAST(s.royalty_rate * COALESCE(p.plays, 0) AS DECIMAL(18,2)) AS amount
    FROM (SELECT DISTINCT artist_id, song_id FROM sings) g
    JOIN (SELECT DISTINCT artist_id FROM artists) a ON a.artist_id = g.artist_id
    JOIN songs s ON s.song_id = g.song_id
    LEFT JOIN plays p ON p.song_id = s.song_id""",
)


def month_close_summary(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """One line for the close: fees, host payouts, label royalties, artist shares and net revenue."""
    paying = ("users", "record_labels", "podcast_hosts", "artists", "songs", "podcast_episodes", "sings", "collaborates", "runs")
    return settlement.close_summary(Tables(spark, root).without_repeats(paying), month)


def subscription_payments(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """One payment per active subscriber, with the service it pays."""
    return services.subscription_payments(Tables(spark, root)["users"], month)


SUBSCRIPTION_PAYMENTS_SQL = """
SELECT DISTINCT user_id, service, email, DATE '2025-01-01' AS month, CAST(monthly_fee AS DECIMAL(18,2)) AS amount
FROM users WHERE is_active
"""


def service_dues(spark: SparkSession, root: str) -> DataFrame:
    """Fees owed to every known service by its active subscribers."""
    t = Tables(spark, root)
    return services.service_dues(services.known_services(t["users"], t["record_labels"]), t["users"])


_KNOWN_SERVICES_SQL = """
SELECT service FROM users WHERE service IS NOT NULL
UNION SELECT service FROM record_labels WHERE service IS NOT NULL
"""

SERVICE_DUES_SQL = f"""
WITH known AS ({_KNOWN_SERVICES_SQL}),
active AS (SELECT DISTINCT user_id, service, monthly_fee FROM users WHERE is_active)
SELECT k.service, CAST(COALESCE(SUM(a.monthly_fee), 0) AS DECIMAL(18,2)) AS owed
FROM known k LEFT JOIN active a ON a.service = k.service
GROUP BY k.service
"""


def credit_service_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each service's stored balance with its dues from active subscribers added."""
    t = Tables(spark, root).without_repeats(("services",))
    return services.credit_service_balances(t["services"], t["users"])


CREDIT_SERVICE_BALANCES_SQL = """
WITH active AS (SELECT DISTINCT user_id, service, monthly_fee FROM users WHERE is_active),
dues AS (SELECT service, SUM(monthly_fee) AS owed FROM active GROUP BY service)
SELECT s.service, s.balance, CAST(COALESCE(d.owed, 0) AS DECIMAL(18,2)) AS owed,
       CAST(s.balance + COALESCE(d.owed, 0) AS DECIMAL(18,2)) AS new_balance
FROM (SELECT DISTINCT service, balance FROM services) s LEFT JOIN dues d ON d.service = s.service
"""


def label_royalties_by_service(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """Label royalties keyed also by each label's service."""
    t = Tables(spark, root)
    return services.label_royalties_by_service(t["record_labels"], t["artists"], t["sings"], t["songs"], month)


LABEL_ROYALTIES_BY_SERVICE_SQL = """
WITH owed AS (
    SELECT a.label_id, SUM(s.royalty_rate * s.current_plays) AS owed
    FROM (SELECT DISTINCT artist_id, label_id FROM artists) a
    JOIN sings g ON g.artist_id = a.artist_id
    JOIN songs s ON s.song_id = g.song_id
    GROUP BY a.label_id)
SELECT l.service, l.earner_id, DATE '2025-01-01' AS month, CAST(COALESCE(o.owed, 0) AS DECIMAL(18,2)) AS amount
FROM record_labels l LEFT JOIN owed o ON o.label_id = l.earner_id
"""


def service_statement(spark: SparkSession, root: str, month: str = OPEN_MONTH) -> DataFrame:
    """Each known service with its subscribers' payments, keeping services without any."""
    t = Tables(spark, root)
    known = services.known_services(t["users"], t["record_labels"])
    return services.service_statement(known, t["users"], month)


SERVICE_STATEMENT_SQL = f"""
WITH known AS ({_KNOWN_SERVICES_SQL}),
paid AS (SELECT DISTINCT user_id, service, email, monthly_fee FROM users WHERE is_active AND service IS NOT NULL)
SELECT k.service, p.user_id, p.email,
       CASE WHEN p.user_id IS NOT NULL THEN DATE '2025-01-01' END AS month,
       CAST(p.monthly_fee AS DECIMAL(18,2)) AS amount
FROM known k LEFT JOIN paid p ON p.service = k.service
"""


MONTH_CLOSE_SUMMARY_SQL = f"""
WITH fee_in AS ({SUBSCRIPTION_REVENUE_SQL}),
host_pay AS ({HOST_PAYOUTS_SQL}),
label_pay AS ({LABEL_ROYALTIES_SQL}),
artist_pay AS ({ARTIST_PAYOUTS_SQL}),
s AS (SELECT (SELECT amount FROM fee_in) AS fees,
             COALESCE((SELECT SUM(amount) FROM host_pay), 0) AS host_payouts,
             COALESCE((SELECT SUM(amount) FROM label_pay), 0) AS label_royalties,
             COALESCE((SELECT SUM(amount) FROM artist_pay), 0) AS artist_shares)
SELECT DATE '2025-01-01' AS month, CAST(fees AS DECIMAL(18,2)) AS fees,
       CAST(host_payouts AS DECIMAL(18,2)) AS host_payouts, CAST(label_royalties AS DECIMAL(18,2)) AS label_royalties,
       CAST(artist_shares AS DECIMAL(18,2)) AS artist_shares,
       CAST(fees - host_payouts - label_royalties AS DECIMAL(18,2)) AS net_revenue
FROM s
"""
