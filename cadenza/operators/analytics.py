"""Analyses of plays, royalties and ledgers beyond the monthly close.

Month-by-month statements replay the settlement rules over every month of
logged plays; the other jobs measure data quality (repeated reports, late
reports, repeated close runs, clashing names and emails) or estimate
figures (distinct songs, play quantiles, next month's plays).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.money import from_cents, money, money_sum, share_of, zero_money
from cadenza.functions.months import is_late
from cadenza.functions.text import email_key, name_key
from cadenza.operators.reports import distinct_logs, ledger_history, song_plays_monthly
from cadenza.operators.settlement import (
    ARTIST_SHARE,
    artist_shares,
    hosted_podcasts,
    label_totals,
    podcast_episode_totals,
    royalty_lines,
    royalty_lines_by_month,
    split_line_pools,
)


def catalogue_song_plays(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Logged plays per song and month for songs in the catalogue only."""
    return song_plays_monthly(logs).join(songs.select("song_id"), "song_id", "left_semi")


def monthly_song_chart(logs: DataFrame, songs: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` most played catalogue songs of each month.

    Ties are broken by song_id in code-point order; positions run from 1
    without gaps. The rank filter lets Spark keep only the top rows of
    each month per partition before the shuffle (window group limit), so a
    month's whole song list never meets in one task.
    Columns: month, position, song_id, title, plays.
    """
    ranked = catalogue_song_plays(logs, songs).withColumn(
        "position",
        F.row_number().over(Window.partitionBy("month").orderBy(F.col("plays").desc(), F.col("song_id").asc())),
    )
    return (
        ranked.where(F.col("position") <= size)
        .join(songs.select("song_id", "title"), "song_id")
        .select("month", F.col("position").cast("int").alias("position"), "song_id", "title", "plays")
    )


def collaborator_counts(artists: DataFrame, collaborates: DataFrame) -> DataFrame:
    """Distinct other artists and distinct songs per artist, from guest credits on either side.

    Both directions of every credit are emitted once each (no pairs are
    formed within a song), and the distinct counts are two-level
    aggregates, so an artist on very many songs spreads over many tasks.
    Columns: artist_id, collaborators, songs.
    """
    both_sides = collaborates.select(
        F.col("main_artist_id").alias("artist_id"), F.col("guest_artist_id").alias("other_id"), "song_id"
    ).unionByName(
        collaborates.select(
            F.col("guest_artist_id").alias("artist_id"), F.col("main_artist_id").alias("other_id"), "song_id"
        )
    )
    counts = both_sides.groupBy("artist_id").agg(
        F.count_distinct(F.when(F.col("other_id") != F.col("artist_id"), F.col("other_id"))).alias("collaborators"),
        F.count_distinct("song_id").alias("songs"),
    )
    return (
        artists.select("artist_id")
        .distinct()
        .join(counts, "artist_id", "left")
        .select(
            "artist_id",
            F.coalesce("collaborators", F.lit(0)).cast("bigint").alias("collaborators"),
            F.coalesce("songs", F.lit(0)).cast("bigint").alias("songs"),
        )
    )


def approx_distinct_songs_by_month(logs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct songs with reports per month (HyperLogLog++, mergeable partial sketches)."""
    return logs.groupBy("month").agg(
        F.approx_count_distinct("song_id", rsd=relative_sd).cast("double").alias("songs")
    )


def approx_monthly_play_quantiles(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-song monthly plays, per month.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    its rank error is at most ``n / accuracy``.
    """
    plays = song_plays_monthly(logs)
    q = plays.groupBy("month").agg(
        F.percentile_approx("plays", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "month",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def repeated_log_rows(logs: DataFrame) -> DataFrame:
    """Repeated delivery of play reports per month.

    Columns: month, rows, distinct_rows, extra_rows, extra_plays (plays the
    copies beyond the first of each row would add twice).
    """
    copies = logs.groupBy("song_id", "play_count", "month", "logged_at").agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("month").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("extra_rows"),
        F.sum((F.col("copies") - 1) * F.col("play_count")).cast("bigint").alias("extra_plays"),
    )


def late_song_plays(logs: DataFrame) -> DataFrame:
    """Plays per song and month from reports that arrived after the month's grace period."""
    return (
        distinct_logs(logs)
        .where(is_late("month", "logged_at"))
        .groupBy("song_id", "month")
        .agg(F.sum("play_count").cast("bigint").alias("plays"))
    )


def late_log_adjustments(logs: DataFrame, songs: DataFrame, sings: DataFrame, artists: DataFrame, labels: DataFrame) -> DataFrame:
    """Royalty labels are still owed from reports that missed their month's grace period.

    Columns: earner_id, month, late_plays, amount.
    """
    lines = royalty_lines_by_month(artists, sings, songs, late_song_plays(logs))
    return (
        lines.join(labels.select(F.col("earner_id").alias("label_id")), "label_id", "left_semi")
        .groupBy(F.col("label_id").alias("earner_id"), "month")
        .agg(F.sum("plays").cast("bigint").alias("late_plays"), money_sum("amount").alias("amount"))
    )


def artist_statement_history(
    artists: DataFrame,
    sings: DataFrame,
    songs: DataFrame,
    collaborates: DataFrame,
    logs: DataFrame,
    share: Decimal | float | str = ARTIST_SHARE,
) -> DataFrame:
    """Per artist and month: plays as main artist and the artist's share of logged royalties.

    Columns: artist_id, month, main_plays, amount.
    """
    lines = royalty_lines_by_month(artists, sings, songs, song_plays_monthly(logs))
    shares = split_line_pools(lines, collaborates, share)
    return shares.groupBy(F.col("payee_id").alias("artist_id"), "month").agg(
        F.sum(F.when(F.col("is_main"), F.col("plays")).otherwise(F.lit(0))).cast("bigint").alias("main_plays"),
        from_cents(F.sum("cents")).alias("amount"),
    )


def label_statement_history(
    labels: DataFrame,
    artists: DataFrame,
    sings: DataFrame,
    songs: DataFrame,
    logs: DataFrame,
    share: Decimal | float | str = ARTIST_SHARE,
) -> DataFrame:
    """Per label and month: logged plays, gross royalty, artist shares and what the label keeps.

    Columns: earner_id, month, plays, gross, artist_shares, kept.
    """
    lines = royalty_lines_by_month(artists, sings, songs, song_plays_monthly(logs))
    return (
        lines.join(labels.select(F.col("earner_id").alias("label_id")), "label_id", "left_semi")
        .groupBy(F.col("label_id").alias("earner_id"), "month")
        .agg(
            F.sum("plays").cast("bigint").alias("plays"),
            money_sum("amount").alias("gross"),
            from_cents(F.sum(share_of("amount", share))).alias("artist_shares"),
        )
        .withColumn("kept", money(F.col("gross") - F.col("artist_shares")))
    )


def reconcile_payments(entries: DataFrame, labels: DataFrame, owed_labels: DataFrame, owed_artists: DataFrame) -> DataFrame:
    """What labels and artists were paid per month against what they were owed.

    ``owed_labels`` and ``owed_artists`` carry party_id, month and owed. Both
    sides are stacked and summed, so a party missing on one side has 0.00
    there. Columns: ledger, party_id, month, paid, owed, difference.
    """
    history = ledger_history(entries).where(F.col("party_id").isNotNull())
    to_labels = history.where(F.col("ledger") == "pays").join(
        labels.select(F.col("earner_id").alias("party_id")), "party_id", "left_semi"
    )
    paid = to_labels.unionByName(history.where(F.col("ledger") == "pays_artists")).select(
        "ledger", "party_id", "month", F.col("amount").alias("paid")
    )
    owed = owed_labels.withColumn("ledger", F.lit("pays")).unionByName(owed_artists.withColumn("ledger", F.lit("pays_artists")))
    sides = paid.unionByName(owed.where(F.col("owed") != 0), allowMissingColumns=True)
    return (
        sides.groupBy("ledger", "party_id", "month")
        .agg(*(F.coalesce(money_sum(c), money(F.lit(0))).alias(c) for c in ("paid", "owed")))
        .withColumn("difference", money(F.col("paid") - F.col("owed")))
    )


def label_royalties_from_plays(labels: DataFrame, artists: DataFrame, sings: DataFrame, songs: DataFrame, plays: DataFrame, month) -> DataFrame:
    """Label royalties with each song's plays taken from ``plays`` (``song_id, plays``), 0 when missing."""
    return label_totals(labels, royalty_lines(artists, sings, songs, month, plays), month)


def artist_payouts_from_plays(
    artists: DataFrame, sings: DataFrame, songs: DataFrame, collaborates: DataFrame, plays: DataFrame, month,
    share: Decimal | float | str = ARTIST_SHARE,
) -> DataFrame:
    """Artist shares with each song's plays taken from ``plays``, 0 when missing."""
    return artist_shares(royalty_lines(artists, sings, songs, month, plays), collaborates, share)


def repeated_close_postings(entries: DataFrame) -> DataFrame:
    """Ledger groups posted by more than one close run, where a rerun may have paid twice.

    Columns: ledger, party_id, month, runs, entries, total, largest_run.
    """
    per_run = (
        ledger_history(entries)
        .groupBy("ledger", "party_id", "month", "run_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("amount"))
    )
    return (
        per_run.groupBy("ledger", "party_id", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("runs"),
            F.sum("entries").cast("bigint").alias("entries"),
            money_sum("amount").alias("total"),
            money(F.max("amount")).alias("largest_run"),
        )
        .where(F.col("runs") >= 2)
    )


def payee_running_totals(entries: DataFrame) -> DataFrame:
    """Each payee's monthly payments and the running total paid so far.

    The window runs per (ledger, party) over at most one row per month, so
    no window partition grows with the number of entries.
    Columns: ledger, party_id, month, amount, to_date.
    """
    monthly = (
        ledger_history(entries)
        .where(F.col("ledger").isin("pays", "pays_artists") & F.col("party_id").isNotNull())
        .groupBy("ledger", "party_id", "month")
        .agg(money_sum("amount").alias("amount"))
    )
    so_far = Window.partitionBy("ledger", "party_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("to_date", money(F.sum("amount").over(so_far)))


def unpaid_episodes(episodes: DataFrame, runs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Episodes a close pays nobody for, because their podcast has no known host.

    reason is ``no_host`` when the podcast has no runs row, else
    ``unknown_host``. Columns: episode_id, podcast_id, reason.
    """
    known = hosts.select(F.col("earner_id").alias("host_id")).distinct().withColumn("known", F.lit(1))
    podcasts = (
        runs.select("host_id", "podcast_id")
        .join(known, "host_id", "left")
        .groupBy("podcast_id")
        .agg(F.max(F.coalesce("known", F.lit(0))).alias("has_known_host"))
    )
    return (
        episodes.select("episode_id", "podcast_id")
        .join(podcasts, "podcast_id", "left")
        .where(F.coalesce(F.col("has_known_host"), F.lit(0)) == 0)
        .select(
            "episode_id",
            "podcast_id",
            F.when(F.col("has_known_host").isNull(), "no_host").otherwise("unknown_host").alias("reason"),
        )
    )


def unmatched_play_reports(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Logged plays of song IDs missing from the catalogue, which no royalty line pays.

    Play logs carry no reference to songs, so a feed can report songs the
    catalogue does not (yet) hold. Per month: how many such song IDs, their
    distinct reports and their plays, and the share of the month's plays
    they are. Columns: month, songs, reports, plays, share_of_plays.
    """
    per_song = distinct_logs(logs).groupBy("song_id", "month").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("play_count").alias("plays")
    )
    flagged = per_song.join(
        songs.select("song_id").distinct().withColumn("known", F.lit(True)), "song_id", "left"
    )
    unknown = F.col("known").isNull()
    return (
        flagged.groupBy("month")
        .agg(
            F.count_if(unknown).cast("bigint").alias("songs"),
            F.sum(F.when(unknown, F.col("reports")).otherwise(F.lit(0))).cast("bigint").alias("reports"),
            F.sum(F.when(unknown, F.col("plays")).otherwise(F.lit(0))).cast("bigint").alias("plays"),
            F.sum("plays").alias("all_plays"),
        )
        .where(F.col("songs") > 0)
        .select(
            "month",
            "songs",
            "reports",
            "plays",
            F.round(F.col("plays") / F.col("all_plays"), 6).alias("share_of_plays"),
        )
    )


def duplicate_subscriber_emails(users: DataFrame) -> DataFrame:
    """Emails shared by two or more subscribers after trimming and lower-casing.

    Columns: email_normal, users, active_users.
    """
    people = users.select("user_id", email_key("email").alias("email_normal"), "is_active").distinct()
    return (
        people.groupBy("email_normal")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct(F.when(F.col("is_active"), F.col("user_id"))).alias("active_users"),
        )
        .where(F.col("users") >= 2)
        .select("email_normal", F.col("users").cast("bigint"), F.col("active_users").cast("bigint"))
    )


def label_name_clashes(labels: DataFrame) -> DataFrame:
    """Label names that collide when case and trailing spaces are ignored.

    Columns: name_normal, labels.
    """
    return (
        labels.select("earner_id", name_key("name").alias("name_normal"))
        .groupBy("name_normal")
        .agg(F.count_distinct("earner_id").cast("bigint").alias("labels"))
        .where(F.col("labels") >= 2)
    )


def forecast_song_plays(logs: DataFrame, songs: DataFrame, history_months: int | None = None, last_month=None) -> DataFrame:
    """Forecast next month's plays per catalogue song with a least-squares trend.

    The trend is that of all months since the first report, or of the last
    ``history_months`` (``t = 1..k``, a month without reports counting as 0
    plays): fit ``plays = a + b t`` and
    extrapolate to ``t = k + 1``, floored at 0. Every catalogue song that was
    ever played has a row, with all its plays as ``history_plays``; one not
    played in those months is forecast at 0. Months without reports are
    handled in closed form (they add to the t sums only), so no song-by-
    month grid is built. ``accrued_royalty`` is the forecast times the
    song's rate, what would be accrued before the logs arrive.

    Columns: song_id, month, forecast_plays, accrued_royalty, history_plays.
    """
    from cadenza.functions.months import as_month

    plays = catalogue_song_plays(logs, songs)
    if last_month is None or history_months is None:
        first_month, latest = logs.agg(F.min("month"), F.max("month")).first()
        last_month = last_month or latest
        if latest is None:
            return plays.sparkSession.createDataFrame(
                [], "song_id string, month date, forecast_plays bigint, accrued_royalty decimal(18,2), history_plays bigint"
            )
    last = as_month(last_month)
    k = history_months
    if k is None:
        k = max(1, 12 * (last.year - first_month.year) + last.month - first_month.month + 1)
    windowed = (
        plays.withColumn("last_month", F.lit(last))
        .withColumn("t", F.lit(k) - F.months_between("last_month", "month").cast("int"))
        .where(F.col("t") <= k)
        .withColumn("recent", F.when(F.col("t") >= 1, F.col("plays")).otherwise(0))
    )
    sums = windowed.groupBy("song_id", "last_month").agg(
        F.sum("recent").cast("double").alias("sy"),
        F.sum(F.col("t") * F.col("recent")).cast("double").alias("sty"),
        F.sum("plays").cast("bigint").alias("history_plays"),
    )
    st = k * (k + 1) / 2.0
    stt = k * (k + 1) * (2 * k + 1) / 6.0
    denom = k * stt - st * st
    slope = (F.lit(k) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(denom) if denom else F.lit(0.0)
    fitted = sums.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.lit(st)) / F.lit(k))
    forecast = F.greatest(F.lit(0.0), F.col("a") + F.col("b") * F.lit(k + 1))
    return (
        fitted.join(songs.select("song_id", "royalty_rate"), "song_id")
        .select(
            "song_id",
            F.add_months("last_month", 1).alias("month"),
            F.round(forecast).cast("bigint").alias("forecast_plays"),
            "royalty_rate",
            "history_plays",
        )
        .select(
            "song_id",
            "month",
            "forecast_plays",
            money(F.col("royalty_rate") * F.col("forecast_plays")).alias("accrued_royalty"),
            "history_plays",
        )
    )


def suspicious_play_spikes(
    logs: DataFrame, songs: DataFrame, times: int = 10, months_before: int = 12, least_months: int = 6
) -> DataFrame:
    """Songs whose plays of a month exceed ``times`` their usual level, with the royalty at stake.

    The usual level is the median of the plays in the calendar months before,
    of those with reports; a song with fewer than ``least_months`` of them is
    not judged. Logs are summed per song and month first, so a song has at
    most one row a month, however many reports it has.

    Columns: song_id, month, plays, usual_plays, royalty.
    """
    plays = song_plays_monthly(logs).join(songs.select("song_id", "royalty_rate"), "song_id")
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("song_id").orderBy(number).rangeBetween(-months_before, -1)
    known = plays.withColumn("known", F.array_sort(F.collect_list("plays").over(before))).where(F.size("known") >= least_months)
    middle = [F.get("known", F.expr(f"(size(known) - {k}) div 2").cast("int")) for k in (0, 1)]
    usual = (middle[0] + middle[1]) / F.lit(2.0)
    return known.withColumn("usual_plays", usual).where(F.col("plays") > times * F.col("usual_plays")).select(
        "song_id", "month", "plays", "usual_plays", money(F.col("royalty_rate") * F.col("plays")).alias("royalty")
    )


def podcast_costs(episodes: DataFrame, runs: DataFrame, hosts: DataFrame) -> DataFrame:
    """What each podcast's hosts are owed for all its episodes, against the listens these brought.

    Every co-host is paid in full; a podcast without a known host costs 0.00.
    Both sides are summed per podcast before they meet.

    Columns: podcast_id, episodes, listens, cost, cost_per_listen (null without listens).
    """
    listens = episodes.groupBy("podcast_id").agg(F.sum(F.coalesce("listen_count", F.lit(0))).cast("bigint").alias("listens"))
    terms = hosted_podcasts(runs, hosts).groupBy("podcast_id").agg(F.sum("flat_fee").alias("fees"), F.sum("ad_bonus").alias("bonuses"))
    totals = podcast_episode_totals(episodes).join(listens, "podcast_id").join(terms, "podcast_id", "left")
    cost = F.coalesce(money(F.col("fees") * F.col("episodes") + F.col("bonuses") * F.col("ads")), zero_money())
    return totals.withColumn("cost", cost).select(
        "podcast_id", "episodes", "listens", "cost",
        F.when(F.col("listens") != 0, F.col("cost").cast("double") / F.col("listens")).alias("cost_per_listen"),
    )
