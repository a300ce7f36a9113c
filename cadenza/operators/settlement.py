"""The monthly settlement: fees in, host fees, label royalties and artist shares out.

All operators are pure ``DataFrame -> DataFrame`` plans over whole tables; the
month is always an explicit argument. Amounts are exact decimals. Tables that
may hold exact repeats (``users``, ``artists``) are de-duplicated on the
columns an operator needs, so a repeated row never pays twice.

Plan shape: aggregation happens before joins wherever the sum allows it
(episodes per podcast, plays per song), so the large fact tables are
reduced to one row per key before they meet the catalogue, and a hot key
(one song or podcast holding a large share of rows) is absorbed by the
map-side partial aggregate instead of landing in one join task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import from_cents, money, money_sum, share_of, zero_money
from cadenza.functions.months import month_lit

ARTIST_SHARE = Decimal("0.70")

MonthArg = str | dt.date


def artist_labels(artists: DataFrame) -> DataFrame:
    """One row per artist and its label; exact repeats of an artist row count once."""
    return artists.select("artist_id", "label_id").distinct()


def royalty_lines(
    artists: DataFrame,
    sings: DataFrame,
    songs: DataFrame,
    month: MonthArg,
    plays: DataFrame | None = None,
) -> DataFrame:
    """Royalty per song and main artist: ``royalty_rate * plays``.

    Plays are the songs' current counters, or, when ``plays`` is given
    (``song_id, plays``), those figures with 0 for songs missing from it.
    Only main-artist credits (``sings``) earn; a pair whose artist or song is
    unknown earns nothing. Activity and paid flags are ignored on purpose.

    Columns: label_id, artist_id, song_id, month, plays, amount.
    """
    if plays is None:
        rated = songs.select("song_id", "royalty_rate", F.col("current_plays").alias("plays"))
    else:
        rated = songs.select("song_id", "royalty_rate").join(
            plays.select("song_id", F.col("plays").cast("bigint").alias("plays")), "song_id", "left"
        ).withColumn("plays", F.coalesce("plays", F.lit(0).cast("bigint")))
    return (
        sings.select("artist_id", "song_id")
        .join(artist_labels(artists), "artist_id")
        .join(rated, "song_id")
        .select(
            "label_id",
            "artist_id",
            "song_id",
            month_lit(month).alias("month"),
            "plays",
            money(F.col("royalty_rate") * F.col("plays")).alias("amount"),
        )
    )


def royalty_lines_by_month(
    artists: DataFrame, sings: DataFrame, songs: DataFrame, song_month_plays: DataFrame
) -> DataFrame:
    """Royalty lines for every month a song has plays (``song_id, month, plays``).

    Columns: label_id, artist_id, song_id, month, plays, amount.
    """
    rated = songs.select("song_id", "royalty_rate").join(
        song_month_plays.select("song_id", "month", "plays"), "song_id"
    )
    return (
        sings.select("artist_id", "song_id")
        .join(artist_labels(artists), "artist_id")
        .join(rated, "song_id")
        .select(
            "label_id",
            "artist_id",
            "song_id",
            "month",
            "plays",
            money(F.col("royalty_rate") * F.col("plays")).alias("amount"),
        )
    )


def label_totals(labels: DataFrame, lines: DataFrame, month: MonthArg) -> DataFrame:
    """Sum royalty lines per label, with a 0.00 row for every label that earned nothing."""
    owed = lines.groupBy(F.col("label_id").alias("earner_id")).agg(money_sum("amount").alias("owed"))
    return labels.select("earner_id").join(owed, "earner_id", "left").select(
        "earner_id",
        month_lit(month).alias("month"),
        F.coalesce("owed", zero_money()).alias("amount"),
    )


def label_royalties(
    labels: DataFrame,
    artists: DataFrame,
    sings: DataFrame,
    songs: DataFrame,
    month: MonthArg,
    plays: DataFrame | None = None,
) -> DataFrame:
    """What the service owes every record label for ``month``.

    Per label, the sum of ``royalty_rate * plays`` over the main-artist
    credits of its artists. Every label gets a row, 0.00 when it has no
    songs. A song with two main artists earns once for each of them.
    """
    return label_totals(labels, royalty_lines(artists, sings, songs, month, plays), month)


def guest_credits(collaborates: DataFrame) -> DataFrame:
    """Distinct guests per (main artist, song); a guest equal to the main artist is ignored."""
    return (
        collaborates.where(F.col("guest_artist_id") != F.col("main_artist_id"))
        .select(
            F.col("main_artist_id").alias("artist_id"),
            "song_id",
            F.col("guest_artist_id").alias("payee_id"),
        )
        .distinct()
    )


def split_line_pools(lines: DataFrame, collaborates: DataFrame, share: Decimal | float | str = ARTIST_SHARE) -> DataFrame:
    """Split each line's artist pool between its main artist and guests, in cents.

    ``pool = share * amount`` rounded half up to cents. With ``n`` artists on
    the line (main plus distinct guests), each gets ``pool div n`` cents and
    the main artist also the remainder, so shares add up to the pool.

    Input lines carry ``artist_id, song_id, month, amount`` and optionally
    ``plays``; the result has one row per (line, payee): artist_id, song_id,
    month, payee_id, is_main, cents, plays (null when lines carry none).
    """
    guests = guest_credits(collaborates)
    guest_counts = guests.groupBy("artist_id", "song_id").agg(F.count(F.lit(1)).alias("guests"))
    pools = (
        lines.select(
            "artist_id",
            "song_id",
            "month",
            (F.col("plays") if "plays" in lines.columns else F.lit(None).cast("bigint")).alias("plays"),
            share_of("amount", share).alias("pool"),
        )
        .join(guest_counts, ["artist_id", "song_id"], "left")
        .withColumn("n", F.coalesce("guests", F.lit(0)) + 1)
        .withColumn("each", F.expr("pool div n"))
    )
    main = pools.select(
        "artist_id",
        "song_id",
        "month",
        F.col("artist_id").alias("payee_id"),
        F.lit(True).alias("is_main"),
        (F.col("each") + F.col("pool") - F.col("n") * F.col("each")).alias("cents"),
        "plays",
    )
    guest = pools.join(guests, ["artist_id", "song_id"]).select(
        "artist_id",
        "song_id",
        "month",
        "payee_id",
        F.lit(False).alias("is_main"),
        F.col("each").alias("cents"),
        "plays",
    )
    return main.unionByName(guest)


def artist_shares(lines: DataFrame, collaborates: DataFrame, share: Decimal | float | str = ARTIST_SHARE) -> DataFrame:
    """Artists' shares of royalty lines, summed per artist and month.

    The split rule is inferred from the service's seeded history, where
    labels kept 30% of each song's royalty and the remaining 70% was shared
    equally by the main artist and the song's guests. Guests are paid
    whatever their label or activity. Every artist credited on a line gets
    a row, possibly 0.00.

    Columns: artist_id, month, amount.
    """
    return (
        split_line_pools(lines, collaborates, share)
        .groupBy(F.col("payee_id").alias("artist_id"), "month")
        .agg(from_cents(F.sum("cents")).alias("amount"))
    )


def artist_payouts(
    artists: DataFrame,
    sings: DataFrame,
    songs: DataFrame,
    collaborates: DataFrame,
    month: MonthArg,
    share: Decimal | float | str = ARTIST_SHARE,
    plays: DataFrame | None = None,
) -> DataFrame:
    """What labels pass on to artists for ``month``: ``share`` of every royalty line, split equally."""
    lines = royalty_lines(artists, sings, songs, month, plays)
    return artist_shares(lines, collaborates, share)


def podcast_episode_totals(episodes: DataFrame) -> DataFrame:
    """Episodes and ads per podcast; a null ad count counts as 0."""
    return episodes.groupBy("podcast_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum(F.coalesce(F.col("ad_count"), F.lit(0))).cast("bigint").alias("ads"),
    )


def hosted_podcasts(runs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Runs rows whose host is a known host, with the host's fee terms."""
    return runs.select("host_id", "podcast_id").join(
        hosts.select(F.col("earner_id").alias("host_id"), "flat_fee", "ad_bonus"), "host_id"
    )


def host_payouts(episodes: DataFrame, runs: DataFrame, hosts: DataFrame, month: MonthArg) -> DataFrame:
    """What each podcast host is owed for ``month``.

    Per host, the sum over every episode of every podcast it runs of
    ``flat_fee + ad_bonus * ad_count`` (null ads count as 0). Each co-host
    is paid in full. Callers choose which episodes count by filtering
    ``episodes``; all of them are paid by default. Episodes are summed per
    podcast before the join (``fee * episodes + bonus * ads`` is the same
    sum), so the join sees one row per podcast.

    Columns: earner_id, month, amount. Hosts without episodes have no row.
    """
    return (
        hosted_podcasts(runs, hosts)
        .join(podcast_episode_totals(episodes), "podcast_id")
        .groupBy(F.col("host_id").alias("earner_id"))
        .agg(money_sum(F.col("flat_fee") * F.col("episodes") + F.col("ad_bonus") * F.col("ads")).alias("amount"))
        .select("earner_id", month_lit(month).alias("month"), "amount")
    )


def not_yet_paid(episodes: DataFrame, paid: DataFrame, month: MonthArg) -> DataFrame:
    """Episodes that no close of a month before ``month`` has paid for (``paid``: episode_id, month)."""
    earlier = paid.where(F.col("month") < month_lit(month)).select("episode_id").distinct()
    return episodes.join(earlier, "episode_id", "left_anti")


def released_in(episodes: DataFrame, month: MonthArg) -> DataFrame:
    """Episodes whose release date falls in ``month``; a null date never does."""
    start = month_lit(month)
    return episodes.where(
        (F.col("release_date") >= start) & (F.col("release_date") < F.add_months(start, 1))
    )


def episode_payouts(episodes: DataFrame, runs: DataFrame, hosts: DataFrame, month: MonthArg) -> DataFrame:
    """What each host is owed per episode of the podcasts it runs.

    Columns: earner_id, episode_id, month, amount. Summed per host this is
    ``host_payouts``.
    """
    return (
        hosted_podcasts(runs, hosts)
        .join(episodes.select("episode_id", "podcast_id", "ad_count"), "podcast_id")
        .select(
            F.col("host_id").alias("earner_id"),
            "episode_id",
            month_lit(month).alias("month"),
            money(F.col("flat_fee") + F.col("ad_bonus") * F.coalesce(F.col("ad_count"), F.lit(0))).alias("amount"),
        )
    )


def active_subscribers(users: DataFrame) -> DataFrame:
    """Distinct active subscribers with the fields payments need."""
    return users.where(F.col("is_active")).select("user_id", "monthly_fee", "service", "email").distinct()


def subscription_revenue(users: DataFrame, month: MonthArg) -> DataFrame:
    """Fees collected from every active subscriber for ``month``; 0.00 when none is active.

    No proration: the registration date is ignored.
    """
    return (
        users.where(F.col("is_active"))
        .select("user_id", "monthly_fee")
        .distinct()
        .agg(F.coalesce(money_sum("monthly_fee"), zero_money()).alias("amount"))
        .select(month_lit(month).alias("month"), "amount")
    )


def deduction(payouts: DataFrame, month: MonthArg) -> DataFrame:
    """The revenue deduction for a set of payouts: minus their sum, 0.00 when empty."""
    return payouts.agg(F.coalesce(money_sum(-F.col("amount")), zero_money()).alias("amount")).select(
        month_lit(month).alias("month"), "amount"
    )


def deduct_host_payouts(episodes: DataFrame, runs: DataFrame, hosts: DataFrame, month: MonthArg) -> DataFrame:
    """Minus this run's host payouts; earlier ledger entries and label payments do not enter."""
    return deduction(host_payouts(episodes, runs, hosts, month), month)


def deduct_label_payouts(
    labels: DataFrame, artists: DataFrame, sings: DataFrame, songs: DataFrame, month: MonthArg
) -> DataFrame:
    """Minus this run's label royalties."""
    return deduction(label_royalties(labels, artists, sings, songs, month), month)


def _posting(df: DataFrame, ledger: str, party: str | None) -> DataFrame:
    return df.select(
        F.lit(ledger).alias("ledger"),
        (F.col(party) if party else F.lit(None).cast("string")).alias("party_id"),
        "month",
        "amount",
    )


POSTING_COLUMNS = ("ledger", "party_id", "month", "amount", "run_id")


def month_postings(
    tables,
    month: MonthArg,
    run_id: str,
    include_fees: bool = True,
    share: Decimal | float | str = ARTIST_SHARE,
) -> DataFrame:
    """All postings of one close run.

    One ``pays`` posting per host payout and per label royalty (zeros
    included), one ``pays_artists`` posting per artist share, and exactly one
    ``service_revenue`` posting: fees (when ``include_fees``) minus host
    payouts minus label royalties, present even at 0. Artist shares come
    out of the labels' money and do not touch service revenue. Payments and
    the revenue deduction are derived from the same rows, so they always
    agree.

    Columns: ledger, party_id, month, amount, run_id.
    """
    hosts = host_payouts(tables["podcast_episodes"], tables["runs"], tables["podcast_hosts"], month)
    lines = royalty_lines(tables["artists"], tables["sings"], tables["songs"], month)
    labels = label_totals(tables["record_labels"], lines, month)
    artists = artist_shares(lines, tables["collaborates"], share)
    signed = hosts.select((-F.col("amount")).alias("amount")).unionByName(
        labels.select((-F.col("amount")).alias("amount"))
    )
    if include_fees:
        signed = signed.unionByName(subscription_revenue(tables["users"], month).select("amount"))
    revenue = signed.agg(F.coalesce(money_sum("amount"), zero_money()).alias("amount")).select(
        month_lit(month).alias("month"), "amount"
    )
    postings = (
        _posting(hosts, "pays", "earner_id")
        .unionByName(_posting(labels, "pays", "earner_id"))
        .unionByName(_posting(artists, "pays_artists", "artist_id"))
        .unionByName(_posting(revenue, "service_revenue", None))
    )
    return postings.withColumn("run_id", F.lit(run_id)).select(*POSTING_COLUMNS)


def close_summary(tables, month: MonthArg, share: Decimal | float | str = ARTIST_SHARE) -> DataFrame:
    """One row for a close: fees in, host payouts, label royalties and artist shares out, net revenue change."""
    parts = (
        subscription_revenue(tables["users"], month).select(F.lit("fees").alias("part"), "amount")
        .unionByName(
            host_payouts(tables["podcast_episodes"], tables["runs"], tables["podcast_hosts"], month)
            .select(F.lit("hosts").alias("part"), "amount")
        )
    )
    lines = royalty_lines(tables["artists"], tables["sings"], tables["songs"], month)
    parts = parts.unionByName(
        label_totals(tables["record_labels"], lines, month).select(F.lit("labels").alias("part"), "amount")
    ).unionByName(
        artist_shares(lines, tables["collaborates"], share).select(F.lit("artists").alias("part"), "amount")
    )

    def part_sum(name: str):
        return F.coalesce(money_sum(F.when(F.col("part") == name, F.col("amount"))), zero_money())

    return parts.agg(
        part_sum("fees").alias("fees"),
        part_sum("hosts").alias("host_payouts"),
        part_sum("labels").alias("label_royalties"),
        part_sum("artists").alias("artist_shares"),
    ).select(
        month_lit(month).alias("month"),
        "fees",
        "host_payouts",
        "label_royalties",
        "artist_shares",
        money(F.col("fees") - F.col("host_payouts") - F.col("label_royalties")).alias("net_revenue"),
    )


def late_postings(tables, plays: DataFrame, run_id: str, share: Decimal | float | str = ARTIST_SHARE) -> DataFrame:
    """Postings that settle plays (song_id, month, plays) of months that are closed already.

    Each month is settled by itself: a ``pays`` posting per label with a
    royalty line, a ``pays_artists`` posting per credited artist, and one
    ``service_revenue`` posting, minus the month's ``pays``, also for a month
    whose plays earn nobody anything. Columns as in ``month_postings``.
    """
    lines = royalty_lines_by_month(tables["artists"], tables["sings"], tables["songs"], plays)
    known = tables["record_labels"].select(F.col("earner_id").alias("label_id"))
    labels = lines.join(known, "label_id", "left_semi").groupBy("label_id", "month").agg(money_sum("amount").alias("amount"))
    paid = labels.groupBy("month").agg(money_sum(-F.col("amount")).alias("amount"))
    revenue = plays.select("month").distinct().join(paid, "month", "left").withColumn("amount", F.coalesce("amount", zero_money()))
    postings = (
        _posting(labels, "pays", "label_id")
        .unionByName(_posting(artist_shares(lines, tables["collaborates"], share), "pays_artists", "artist_id"))
        .unionByName(_posting(revenue, "service_revenue", None))
    )
    return postings.withColumn("run_id", F.lit(run_id)).select(*POSTING_COLUMNS)


def payee_items(tables, month: MonthArg, share: Decimal | float | str = ARTIST_SHARE) -> DataFrame:
    """What every label, host and artist gets for each song or episode in ``month``.

    Summed by ledger and party_id, the amounts equal the payments of a close.
    Columns: ledger, party_id, item_type, item_id, title, month, amount.
    """
    lines = royalty_lines(tables["artists"], tables["sings"], tables["songs"], month)
    known = tables["record_labels"].select(F.col("earner_id").alias("label_id"))
    labels = lines.join(known, "label_id", "left_semi").groupBy(F.col("label_id").alias("party_id"), "song_id").agg(money_sum("amount").alias("amount"))
    artists = split_line_pools(lines, tables["collaborates"], share).groupBy(F.col("payee_id").alias("party_id"), "song_id").agg(from_cents(F.sum("cents")).alias("amount"))
    songs = labels.withColumn("ledger", F.lit("pays")).unionByName(artists.withColumn("ledger", F.lit("pays_artists")))
    songs = songs.join(tables["songs"].select("song_id", "title"), "song_id")
    episodes = episode_payouts(tables["podcast_episodes"], tables["runs"], tables["podcast_hosts"], month)
    episodes = episodes.join(tables["podcast_episodes"].select("episode_id", "title"), "episode_id")

    def items(df: DataFrame, ledger: F.Column, party: str, kind: str) -> DataFrame:
        return df.select(
            ledger.alias("ledger"), F.col(party).alias("party_id"), F.lit(kind).alias("item_type"),
            F.col(f"{kind}_id").alias("item_id"), "title", month_lit(month).alias("month"), "amount",
        )

    return items(songs, F.col("ledger"), "party_id", "song").unionByName(items(episodes, F.lit("pays"), "earner_id", "episode"))
