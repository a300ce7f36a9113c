"""Financial reports over the stored ledgers, and play counts over the play logs.

Ledger history is ``ledger_entries``; rows with the same ``entry_id`` are one
entry (a posting delivered twice counts once). Three ledgers share the
table: ``service_revenue`` (net revenue of the service, no party),
``pays`` (paid to an earner: a label or a host) and ``pays_artists``.
Reports cover all history, include negative corrections and have no row
for a group without entries.

Play logs are partial counts: many rows per song and month whose sum is the
month's plays; exact repeats are one report delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import money_sum

GRAINS = ("total", "annual", "monthly")


def ledger_history(entries: DataFrame) -> DataFrame:
    """Distinct entries: the same entry_id delivered twice counts once (copies of an entry are equal)."""
    return entries.select("entry_id", "ledger", "party_id", "month", "amount", "run_id", "posted_at").distinct()


def _entries(entries: DataFrame, ledger: str) -> DataFrame:
    return (
        entries.where(F.col("ledger") == ledger)
        .select("entry_id", "party_id", "month", "amount")
        .distinct()
    )


def _payments(entries: DataFrame, ledger: str, parties: DataFrame | None) -> DataFrame:
    paid = _entries(entries, ledger).where(F.col("party_id").isNotNull())
    if parties is not None:
        paid = paid.join(
            parties.select(F.col("earner_id").alias("party_id")).distinct(), "party_id", "left_semi"
        )
    return paid


def _by_grain(df: DataFrame, keys: list[str], grain: str, party_alias: str | None) -> DataFrame:
    group = []
    if party_alias:
        group.append(F.col("party_id").alias(party_alias))
    if grain == "annual":
        group.append(F.year("month").alias("year"))
    elif grain == "monthly":
        group.append(F.col("month"))
    return df.groupBy(*group).agg(money_sum("amount").alias("total"))


def service_revenue_total(entries: DataFrame) -> DataFrame:
    """Grand total of net service revenue; null when there is no entry."""
    return _entries(entries, "service_revenue").agg(money_sum("amount").alias("total"))


def service_revenue_monthly(entries: DataFrame) -> DataFrame:
    """Net service revenue per month; several runs in a month add up."""
    return _by_grain(_entries(entries, "service_revenue"), [], "monthly", None)


def service_revenue_annual(entries: DataFrame) -> DataFrame:
    """Net service revenue per calendar year."""
    return _by_grain(_entries(entries, "service_revenue"), [], "annual", None)


def payments(entries: DataFrame, ledger: str, grain: str, parties: DataFrame | None = None, party_alias: str = "earner_id") -> DataFrame:
    """Payments of one ledger per party at one grain (total, annual or monthly).

    With ``parties`` (a table with ``earner_id``), only entries whose party
    is one of them count, compared exactly; other parties are left out.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    return _by_grain(_payments(entries, ledger, parties), [], grain, party_alias)


def label_payments(entries: DataFrame, labels: DataFrame, grain: str) -> DataFrame:
    return payments(entries, "pays", grain, labels)


def host_payments(entries: DataFrame, hosts: DataFrame, grain: str) -> DataFrame:
    return payments(entries, "pays", grain, hosts)


def artist_payments(entries: DataFrame, grain: str) -> DataFrame:
    """Payments to artists, whether or not the artist is in the catalogue."""
    return payments(entries, "pays_artists", grain, None, "artist_id")


def _grain_label(gid: str) -> F.Column:
    return F.when(F.col(gid) == 3, "total").when(F.col(gid) == 1, "annual").otherwise("monthly")


def service_revenue_report(entries: DataFrame) -> DataFrame:
    """Net service revenue as one total, per year and per month, in one aggregate.

    ``rollup(year, month)`` produces the three grains from a single scan and
    shuffle. Columns: grain, year, month, total.
    """
    rows = _entries(entries, "service_revenue").select(F.year("month").alias("year"), "month", "amount")
    return (
        rows.rollup("year", "month")
        .agg(money_sum("amount").alias("total"), F.grouping_id().alias("gid"))
        .select(_grain_label("gid").alias("grain"), "year", "month", "total")
    )


def party_entries(entries: DataFrame, labels: DataFrame, hosts: DataFrame) -> DataFrame:
    """Ledger entries tagged with the kind of party they pay.

    service (service_revenue), label and host (pays, party in the label or
    host table), artist (pays_artists, any non-null party). ``pays``
    entries of other parties are left out.
    """
    earners = (
        labels.select(F.col("earner_id").alias("party_id"), F.lit("label").alias("earner_type"))
        .unionByName(hosts.select(F.col("earner_id").alias("party_id"), F.lit("host").alias("earner_type")))
        .distinct()
        .withColumn("ledger", F.lit("pays"))
    )
    party_type = (
        F.when(F.col("ledger") == "service_revenue", "service")
        .when((F.col("ledger") == "pays_artists") & F.col("party_id").isNotNull(), "artist")
        .otherwise(F.col("earner_type"))
    )
    return (
        ledger_history(entries)
        .join(earners, ["ledger", "party_id"], "left")
        .select(
            party_type.alias("party_type"),
            F.when(F.col("ledger") != "service_revenue", F.col("party_id")).alias("party_id"),
            "month",
            "amount",
        )
        .where(F.col("party_type").isNotNull())
    )


def financial_report(entries: DataFrame, labels: DataFrame, hosts: DataFrame) -> DataFrame:
    """Every financial report in one result, from a single grouping-sets aggregate.

    Parties are the service, labels, hosts and artists; each gets its
    total, annual and monthly rows. Columns: party_type, party_id, grain,
    year, month, total.
    """
    rows = party_entries(entries, labels, hosts).withColumn("year", F.year("month"))
    report = rows.groupingSets(
        [
            ["party_type", "party_id"],
            ["party_type", "party_id", "year"],
            ["party_type", "party_id", "year", "month"],
        ],
        "party_type",
        "party_id",
        "year",
        "month",
    ).agg(money_sum("amount").alias("total"), F.grouping_id().alias("gid"))
    return report.select("party_type", "party_id", _grain_label("gid").alias("grain"), "year", "month", "total")


def distinct_logs(logs: DataFrame) -> DataFrame:
    """Play reports with exact repeats removed."""
    return logs.select("song_id", "play_count", "month", "logged_at").distinct()


def song_plays_monthly(logs: DataFrame) -> DataFrame:
    """Logged plays per song and month, late reports included; song_id need not be in the catalogue.

    Repeats are removed on the full row (spread evenly over all columns,
    so a hot song does not concentrate the de-duplication), then plays are
    summed with a map-side partial aggregate.
    """
    return (
        distinct_logs(logs)
        .groupBy("song_id", "month")
        .agg(F.sum("play_count").cast("bigint").alias("plays"))
    )


def artist_plays_monthly(logs: DataFrame, sings: DataFrame) -> DataFrame:
    """Logged plays per main artist and month; guests are not credited.

    A song with two main artists counts fully for each; logs of songs
    nobody sings credit no one.
    """
    return (
        song_plays_monthly(logs)
        .join(sings.select("artist_id", "song_id").distinct(), "song_id")
        .groupBy("artist_id", "month")
        .agg(F.sum("plays").cast("bigint").alias("plays"))
    )


def album_plays_monthly(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Logged plays per album and month, with the album as stored on the song."""
    return (
        song_plays_monthly(logs)
        .join(songs.select("song_id", "album_id"), "song_id")
        .groupBy("album_id", "month")
        .agg(F.sum("plays").cast("bigint").alias("plays"))
    )


def song_plays_in_month(logs: DataFrame, month) -> DataFrame:
    """Logged plays per song for one month (``song_id, plays``); the month filter reaches the scan."""
    from cadenza.functions.months import month_lit

    return song_plays_monthly(logs.where(F.col("month") == month_lit(month))).select("song_id", "plays")
