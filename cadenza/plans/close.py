"""The monthly close as a command: check, compute postings, write them once per run.

A close run is identified by ``run_id``. Its postings
``(ledger, party_id, month, amount, run_id)`` are written in one job into a
postings table partitioned by month and run_id, with dynamic partition
overwrite: rerunning a run_id replaces exactly that run's partition, a new
run_id adds one, and payments and their revenue deduction land in the same
partition of the same job, so they are written together or not at all.
Because the revenue posting always exists (even at 0), a run's partition is
never empty and a rerun always replaces the previous attempt.

A ledger is then its history (``ledger_entries``) plus the postings of every
run not already in that history, summed per (ledger, party, month).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.money import money_sum
from cadenza.functions.months import as_month, is_late
from cadenza.operators import integrity
from cadenza.operators.reports import distinct_logs, ledger_history
from cadenza.operators.settlement import host_payouts, hosted_podcasts, late_postings, month_postings, not_yet_paid, payee_items
from cadenza.schemas import FOREIGN_KEYS, MONEY, RECORD_SCHEMAS
from cadenza.session import new_work_dir
from cadenza.sources.tables import Tables, path_exists, table_path

OPEN_MONTH = "2025-01-01"
FIRST_RUN = "close-2025-01-r1"
FIRST_LATE_RUN = "late-2025-01-r1"

POSTINGS_SCHEMA = "ledger string, party_id string, amount decimal(18,2), month date, run_id string"

# Tables a close pays from, and the keys that must identify one row each.
PAYING_KEYS = {
    "users": ("user_id",),
    "record_labels": ("earner_id",),
    "podcast_hosts": ("earner_id",),
    "artists": ("artist_id",),
    "songs": ("song_id",),
    "podcast_episodes": ("episode_id",),
}

# Tables whose identical rows a close counts once.
PAYING_TABLES = (*PAYING_KEYS, "sings", "collaborates", "runs")

# References a close follows; an orphan pays nobody, and is reported.
PAYING_EDGES = tuple(
    fk for fk in FOREIGN_KEYS if fk.table in {"artists", "sings", "collaborates", "runs"}
)


class CloseRefused(RuntimeError):
    """Raised when the inputs of a close would make a payment ambiguous."""


def check_close_inputs(tables: Tables) -> DataFrame:
    """Refuse a close whose paying tables have keys shared by different rows.

    Exact repeats are harmless (they count once) but two different rows
    under one key would make a fee or rate ambiguous and could pay twice,
    so they stop the close. Orphan references are not fatal (they pay
    nobody by rule); they are returned as a report.
    """
    ambiguous = reduce(
        DataFrame.unionByName,
        [integrity.ambiguous_keys(tables[t].select(*tables[t].columns), k, t) for t, k in PAYING_KEYS.items()],
    )
    found = ambiguous.limit(20).collect()
    if found:
        detail = ", ".join(f"{r.table_name}:{r.key_value} x{r.n}" for r in found)
        raise CloseRefused(f"keys shared by different rows: {detail}")
    return integrity.foreign_key_orphans(tables, PAYING_EDGES)


def postings_path(ledger_root: str) -> str:
    return f"{ledger_root.rstrip('/')}/postings.parquet"


def write_postings(postings: DataFrame, ledger_root: str) -> str:
    """Write a run's postings into its (month, run_id) partition, replacing only that partition."""
    path = postings_path(ledger_root)
    (
        postings.select("ledger", "party_id", "amount", "month", "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "run_id")
        .parquet(path)
    )
    return path


def read_postings(spark: SparkSession, ledger_root: str) -> DataFrame:
    return spark.read.schema(POSTINGS_SCHEMA).parquet(postings_path(ledger_root)).select(
        "ledger", "party_id", "month", "amount", "run_id"
    )


def check_run_month(spark: SparkSession, ledger_root: str, month: str, run_id: str) -> None:
    """Refuse a run that was posted to another month: applying it would pay both."""
    if not path_exists(spark, postings_path(ledger_root)):
        return
    elsewhere = read_postings(spark, ledger_root).where((F.col("run_id") == run_id) & (F.col("month") != F.lit(as_month(month))))
    posted = elsewhere.select("month").first()
    if posted:
        raise CloseRefused(f"run {run_id} is already posted to {posted.month}")


def run_close(
    spark: SparkSession,
    root: str,
    ledger_root: str,
    month: str = OPEN_MONTH,
    run_id: str = FIRST_RUN,
    include_fees: bool = True,
    check: bool = True,
) -> DataFrame:
    """The monthly-close command: check inputs, compute the run's postings and write them.

    With ``include_fees`` false only the outgoing money is posted (hosts,
    labels, artists and their deduction). Returns the run's postings as
    written (the month and run_id filters prune to its partition). A run_id
    belongs to one month; identical rows of a paying table count once.
    """
    check_run_month(spark, ledger_root, month, run_id)
    tables = Tables(spark, root).without_repeats(PAYING_TABLES)
    if check:
        orphans = check_close_inputs(tables)
        orphans.write.mode("overwrite").parquet(
            f"{ledger_root.rstrip('/')}/close_orphans/run_id={run_id}"
        )
    postings = month_postings(tables, month, run_id, include_fees=include_fees)
    write_postings(postings, ledger_root)
    return read_postings(spark, ledger_root).where(
        (F.col("month") == F.lit(as_month(month))) & (F.col("run_id") == run_id)
    )


def close_month(spark: SparkSession, root: str, month: str = OPEN_MONTH, run_id: str = FIRST_RUN, ledger_root: str | None = None) -> DataFrame:
    """Close a month: fees in, hosts and labels paid, artist shares passed on; returns the run's postings."""
    return run_close(spark, root, ledger_root or new_work_dir(spark, "ledgers"), month, run_id)


def pay_out_month(spark: SparkSession, root: str, month: str = OPEN_MONTH, run_id: str = FIRST_RUN, ledger_root: str | None = None) -> DataFrame:
    """All outgoing money of a close (no subscription fees), with its revenue deduction."""
    return run_close(spark, root, ledger_root or new_work_dir(spark, "ledgers"), month, run_id, include_fees=False)


def ledger_balances(history: DataFrame, postings: DataFrame) -> DataFrame:
    """History plus the postings of every run not already in it, per (ledger, party, month).

    A run already present in the history is skipped, and a run's postings
    delivered twice count once (a posting is unique per ledger, party, month
    and run), so a run is applied at most once. Columns: ledger, party_id,
    month, amount.
    """
    entries = ledger_history(history)
    applied = entries.select("run_id").distinct()
    new = postings.select("ledger", "party_id", "month", "amount", "run_id").distinct().join(applied, "run_id", "left_anti")
    rows = entries.select("ledger", "party_id", "month", "amount").unionByName(
        new.select("ledger", "party_id", "month", "amount")
    )
    return rows.groupBy("ledger", "party_id", "month").agg(money_sum("amount").alias("amount"))


def ledgers_path(ledger_root: str) -> str:
    return f"{ledger_root.rstrip('/')}/ledgers.parquet"


def write_ledgers(balances: DataFrame, ledger_root: str) -> str:
    """Write the three ledgers in one job, each ledger's rows partitioned by month.

    Rows are rebalanced by ledger and month, so most tasks write a single
    folder; adaptive execution splits a month too large for one task into
    pieces of the advisory size and merges small months, so no month, however
    busy, lands in one task.
    """
    path = ledgers_path(ledger_root)
    (
        balances.select("party_id", "amount", "ledger", "month")
        .hint("rebalance", "ledger", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("ledger", "month")
        .parquet(path)
    )
    return path


def read_ledgers(spark: SparkSession, ledger_root: str) -> DataFrame:
    return (
        spark.read.schema("party_id string, amount decimal(18,2), ledger string, month date")
        .parquet(ledgers_path(ledger_root))
        .select("ledger", "party_id", "month", F.col("amount").cast(MONEY).alias("amount"))
    )


def apply_close_to_ledgers(
    spark: SparkSession,
    root: str,
    month: str = OPEN_MONTH,
    run_id: str = FIRST_RUN,
    ledger_root: str | None = None,
) -> DataFrame:
    """Close the month, add its postings to the ledger history and write the three ledgers.

    Returns each ledger's amount per party and month.
    """
    ledger_root = ledger_root or new_work_dir(spark, "ledgers")
    run_close(spark, root, ledger_root, month, run_id)
    balances = ledger_balances(Tables(spark, root)["ledger_entries"], read_postings(spark, ledger_root))
    write_ledgers(balances, ledger_root)
    return read_ledgers(spark, ledger_root)


def host_payouts_unpaid_episodes_only(
    spark: SparkSession, root: str, month: str = OPEN_MONTH, run_id: str = FIRST_RUN, ledger_root: str | None = None
) -> DataFrame:
    """Host payouts that pay each episode once ever; the episodes paid now are recorded under ``ledger_root``.

    An episode is due unless the stored record, or an earlier month recorded
    under ``ledger_root``, has it. A rerun replaces the record of its month.
    """
    path = table_path(ledger_root or new_work_dir(spark, "ledgers"), "paid_episodes")
    t = Tables(spark, root)
    paid = t["paid_episodes"].select("episode_id", "month")
    if path_exists(spark, path):
        paid = paid.unionByName(spark.read.schema(RECORD_SCHEMAS["paid_episodes"]).parquet(path).select("episode_id", "month"))
    due = not_yet_paid(t["podcast_episodes"], paid, month)
    hosted = hosted_podcasts(t["runs"], t["podcast_hosts"]).select("podcast_id")
    record = due.join(hosted, "podcast_id", "left_semi").select("episode_id", F.lit(run_id).alias("run_id")).distinct()
    record.write.mode("overwrite").parquet(f"{path}/month={as_month(month)}")
    return host_payouts(due, t["runs"], t["podcast_hosts"], month)


def reverse_close_run(spark: SparkSession, root: str, run_id: str = "close-2024-12-r2", ledger_root: str | None = None) -> DataFrame:
    """Post the opposite of everything a run put into the ledger history, and return these postings.

    They are a run of their own among the postings, named after the reversed
    one and written in one job for all ledgers. Reversing again replaces them
    by the same rows, and a run is applied to the ledgers once at most.
    """
    ledger_root = ledger_root or new_work_dir(spark, "ledgers")
    reversal = f"reverse-{run_id}"
    entries = ledger_history(Tables(spark, root)["ledger_entries"].where(F.col("run_id") == run_id))
    opposite = entries.groupBy("ledger", "party_id", "month").agg(money_sum(-F.col("amount")).alias("amount"))
    write_postings(opposite.withColumn("run_id", F.lit(reversal)), ledger_root)
    posted = read_postings(spark, ledger_root).where(F.col("run_id") == reversal)
    return posted.select("ledger", "party_id", "month", "amount", F.lit(run_id).alias("reversed_run_id"))


REPORT = ["song_id", "play_count", "month", "logged_at"]


def settle_late_plays(spark: SparkSession, root: str, run_id: str = FIRST_LATE_RUN, ledger_root: str | None = None) -> DataFrame:
    """Pay for play reports that came after their month's grace period, as postings to the months they belong to.

    The reports a run settles are recorded under ``ledger_root`` before it
    posts, and the postings are computed from that record. Reports that
    another run has recorded are left out, so none is paid twice; a rerun
    replaces its own record and postings. A month that only an earlier
    attempt posted to keeps one posting, of 0.00.
    """
    ledger_root = ledger_root or new_work_dir(spark, "ledgers")
    record = table_path(ledger_root, "settled_reports")
    tables = Tables(spark, root).without_repeats(PAYING_TABLES)
    late = distinct_logs(tables["song_logs"]).where(is_late("month", "logged_at")).select(*REPORT)
    schema = late.schema
    if path_exists(spark, record):
        settled = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema)}, run_id string").parquet(record)
        others = settled.where(F.col("run_id") != run_id).toDF(*(f"settled_{c}" for c in settled.columns))
        same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"settled_{c}")) for c in REPORT))
        late = late.join(others, same, "left_anti")
    own = f"{record}/run_id={run_id}"
    late.write.mode("overwrite").parquet(own)

    plays = spark.read.schema(schema).parquet(own).groupBy("song_id", "month").agg(F.sum("play_count").cast("bigint").alias("plays"))
    postings = late_postings(tables, plays, run_id)
    if path_exists(spark, postings_path(ledger_root)):
        months = read_postings(spark, ledger_root).where(F.col("run_id") == run_id).select("month").distinct().collect()
        before = spark.createDataFrame([("service_revenue", None, r.month, None, run_id) for r in months], postings.schema)
        empty = before.join(plays.select("month").distinct(), "month", "left_anti").withColumn("amount", F.lit(0).cast(MONEY))
        postings = postings.unionByName(empty)
    write_postings(postings, ledger_root)
    posted = read_postings(spark, ledger_root).where(F.col("run_id") == run_id)
    return posted.select("ledger", "party_id", "month", "amount", "run_id")


def payee_statements(spark: SparkSession, root: str, month: str = OPEN_MONTH, out_root: str | None = None) -> DataFrame:
    """Itemised statements of a month's close, per song or episode; a rerun replaces the month's statements."""
    path = f"{table_path(out_root or new_work_dir(spark, 'statements'), 'payee_statements')}/month={as_month(month)}"
    items = payee_items(Tables(spark, root).without_repeats(PAYING_TABLES), month)
    items.drop("month").write.mode("overwrite").parquet(path)
    written = spark.read.schema(items.drop("month").schema).parquet(path)
    return written.withColumn("month", F.lit(as_month(month))).select(*items.columns)


def _postings_sql(run_id: str, include_fees: bool) -> str:
    from cadenza.plans.settlement import (
        ARTIST_PAYOUTS_SQL,
        HOST_PAYOUTS_SQL,
        LABEL_ROYALTIES_SQL,
        SUBSCRIPTION_REVENUE_SQL,
    )

    fees = "(SELECT amount FROM fee_in)" if include_fees else "0"
    return f"""
WITH fee_in AS ({SUBSCRIPTION_REVENUE_SQL}),
host_pay AS ({HOST_PAYOUTS_SQL}),
label_pay AS ({LABEL_ROYALTIES_SQL}),
artist_pay AS ({ARTIST_PAYOUTS_SQL})
SELECT 'pays' AS ledger, earner_id AS party_id, month, amount, '{run_id}' AS run_id FROM host_pay
UNION ALL SELECT 'pays', earner_id, month, amount, '{run_id}' FROM label_pay
UNION ALL SELECT 'pays_artists', artist_id, month, amount, '{run_id}' FROM artist_pay
UNION ALL SELECT 'service_revenue', NULL, DATE '2025-01-01',
    CAST({fees} - COALESCE((SELECT SUM(amount) FROM host_pay), 0)
         - COALESCE((SELECT SUM(amount) FROM label_pay), 0) AS DECIMAL(18,2)), '{run_id}'
"""


CLOSE_MONTH_SQL = _postings_sql(FIRST_RUN, include_fees=True)
PAY_OUT_MONTH_SQL = _postings_sql(FIRST_RUN, include_fees=False)

APPLY_CLOSE_TO_LEDGERS_SQL = f"""
WITH postings AS ({CLOSE_MONTH_SQL}),
hist AS (SELECT DISTINCT entry_id, ledger, party_id, month, amount, run_id FROM ledger_entries),
all_rows AS (
    SELECT ledger, party_id, month, amount FROM hist
    UNION ALL
    SELECT ledger, party_id, month, amount FROM postings WHERE run_id NOT IN (SELECT run_id FROM hist))
SELECT ledger, party_id, month, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount FROM all_rows GROUP BY ledger, party_id, month
"""

HOST_PAYOUTS_UNPAID_EPISODES_ONLY_SQL = """
SELECT r.host_id AS earner_id, DATE '2025-01-01' AS month,
       CAST(SUM(h.flat_fee + h.ad_bonus * COALESCE(e.ad_count, 0)) AS DECIMAL(18,2)) AS amount
FROM podcast_episodes e
JOIN runs r ON r.podcast_id = e.podcast_id
JOIN podcast_hosts h ON h.earner_id = r.host_id
WHERE NOT EXISTS (SELECT 1 FROM paid_episodes p WHERE p.episode_id = e.episode_id AND p.month < DATE '2025-01-01')
GROUP BY r.host_id
"""

REVERSE_CLOSE_RUN_SQL = """
SELECT ledger, party_id, month, CAST(-SUM(amount) AS DECIMAL(18,2)) AS amount, 'close-2024-12-r2' AS reversed_run_id
FROM (SELECT DISTINCT entry_id, ledger, party_id, month, amount FROM ledger_entries WHERE run_id = 'close-2024-12-r2')
GROUP BY ledger, party_id, month
"""

_LINES = """
SELECT a.label_id, g.artist_id, g.song_id, {month} AS month, CAST(s.royalty_rate * {plays} AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT artist_id, song_id FROM sings) g
JOIN (SELECT DISTINCT artist_id, label_id FROM artists) a ON a.artist_id = g.artist_id
JOIN (SELECT DISTINCT * FROM songs) s ON s.song_id = g.song_id"""

_SHARES = """
guests AS (
    SELECT DISTINCT main_artist_id AS artist_id, song_id, guest_artist_id AS payee_id
    FROM collaborates WHERE guest_artist_id <> main_artist_id),
pools AS (
    SELECT l.*, CAST(ROUND(l.amount * 0.70, 2) * 100 AS BIGINT) AS pool,
           1 + (SELECT COUNT(*) FROM guests g WHERE g.artist_id = l.artist_id AND g.song_id = l.song_id) AS n
    FROM lines l),
shares AS (
    SELECT artist_id AS payee_id, song_id, month, pool // n + pool - n * (pool // n) AS cents FROM pools
    UNION ALL
    SELECT g.payee_id, p.song_id, p.month, p.pool // p.n
    FROM pools p JOIN guests g ON g.artist_id = p.artist_id AND g.song_id = p.song_id)"""

SETTLE_LATE_PLAYS_SQL = f"""
WITH late AS (
    SELECT song_id, month, SUM(play_count) AS plays
    FROM (SELECT DISTINCT song_id, play_count, month, logged_at FROM song_logs)
    WHERE logged_at >= CAST(month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
    GROUP BY 1, 2),
lines AS ({_LINES.format(month="l.month", plays="l.plays")} JOIN late l ON l.song_id = g.song_id),
{_SHARES},
label_pay AS (
    SELECT label_id, month, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
    FROM lines WHERE label_id IN (SELECT earner_id FROM record_labels) GROUP BY 1, 2)
SELECT 'pays' AS ledger, label_id AS party_id, month, amount, '{FIRST_LATE_RUN}' AS run_id FROM label_pay
UNION ALL
SELECT 'pays_artists', payee_id, month, CAST(SUM(cents) / 100.0 AS DECIMAL(18,2)), '{FIRST_LATE_RUN}' FROM shares GROUP BY payee_id, month
UNION ALL
SELECT 'service_revenue', NULL, m.month, CAST(-COALESCE(SUM(p.amount), 0) AS DECIMAL(18,2)), '{FIRST_LATE_RUN}'
FROM (SELECT DISTINCT month FROM late) m LEFT JOIN label_pay p ON p.month = m.month GROUP BY m.month
"""

PAYEE_STATEMENTS_SQL = f"""
WITH lines AS ({_LINES.format(month="DATE '2025-01-01'", plays="s.current_plays")}),
{_SHARES},
song_pay AS (
    SELECT 'pays' AS ledger, label_id AS party_id, song_id, SUM(amount) AS amount
    FROM lines WHERE label_id IN (SELECT earner_id FROM record_labels) GROUP BY 2, 3
    UNION ALL SELECT 'pays_artists', payee_id, song_id, SUM(cents) / 100.0 FROM shares GROUP BY 2, 3)
SELECT p.ledger, p.party_id, 'song' AS item_type, p.song_id AS item_id, s.title, DATE '2025-01-01' AS month, CAST(p.amount AS DECIMAL(18,2)) AS amount
FROM song_pay p JOIN (SELECT DISTINCT song_id, title FROM songs) s ON s.song_id = p.song_id
UNION ALL
SELECT 'pays', r.host_id, 'episode', e.episode_id, e.title, DATE '2025-01-01', CAST(h.flat_fee + h.ad_bonus * COALESCE(e.ad_count, 0) AS DECIMAL(18,2))
FROM (SELECT DISTINCT * FROM runs) r
JOIN (SELECT DISTINCT * FROM podcast_hosts) h ON h.earner_id = r.host_id
JOIN (SELECT DISTINCT * FROM podcast_episodes) e ON e.podcast_id = r.podcast_id
"""
