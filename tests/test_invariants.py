"""Invariants of the settlement on the real tables, and of the artist split on random lines."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadenza.operators import settlement
from cadenza.sources.tables import Tables

from .support import data_dir

OPEN = "2025-01-01"


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def t(spark, request):
    return Tables(spark, data_dir(request.param))


def total(df, column="amount"):
    return df.agg(F.sum(column)).first()[0] or D("0")


def test_revenue_change_is_fees_minus_payouts(t):
    postings = settlement.month_postings(t, OPEN, "r1").collect()
    by_ledger: dict = {}
    for row in postings:
        by_ledger.setdefault(row["ledger"], []).append(row)
    assert len(by_ledger["service_revenue"]) == 1
    fees = total(settlement.subscription_revenue(t["users"], OPEN))
    hosts = total(settlement.host_payouts(t["podcast_episodes"], t["runs"], t["podcast_hosts"], OPEN))
    labels = total(settlement.label_royalties(t["record_labels"], t["artists"], t["sings"], t["songs"], OPEN))
    assert by_ledger["service_revenue"][0]["amount"] == fees - hosts - labels
    assert sum(r["amount"] for r in by_ledger["pays"]) == hosts + labels


def test_artist_shares_add_up_to_the_pools(t):
    lines = settlement.royalty_lines(t["artists"], t["sings"], t["songs"], OPEN)
    pools = lines.agg(F.sum(F.round(F.col("amount") * F.lit(D("0.70")), 2))).first()[0]
    shares = total(settlement.artist_shares(lines, t["collaborates"]))
    assert shares == pools


def test_label_royalties_equal_their_lines(t):
    lines = settlement.royalty_lines(t["artists"], t["sings"], t["songs"], OPEN)
    labels = t["record_labels"].select(F.col("earner_id").alias("label_id"))
    owed = total(lines.join(labels, "label_id", "left_semi"))
    assert total(settlement.label_royalties(t["record_labels"], t["artists"], t["sings"], t["songs"], OPEN)) == owed


cents = st.integers(min_value=0, max_value=10**9)


@settings(max_examples=25, deadline=None)
@given(amounts=st.lists(st.tuples(cents, st.integers(min_value=0, max_value=4)), min_size=1, max_size=6))
def test_split_is_exact_and_fair(spark, amounts):
    rows = [(f"m{i}", f"s{i}", D(a) / 100) for i, (a, _) in enumerate(amounts)]
    lines = spark.createDataFrame(rows, "artist_id string, song_id string, amount decimal(18,2)").withColumn(
        "month", F.lit(OPEN).cast("date")
    )
    guests = [(f"m{i}", f"g{i}_{k}", f"s{i}") for i, (_, n) in enumerate(amounts) for k in range(n)]
    collaborates = spark.createDataFrame(guests, "main_artist_id string, guest_artist_id string, song_id string")
    shares = {r["payee_id"]: r for r in settlement.split_line_pools(lines, collaborates).collect()}
    for i, (a, n) in enumerate(amounts):
        pool = int((D(a) * D("0.70") / 100).quantize(D("0.01"), rounding="ROUND_HALF_UP") * 100)
        main = shares[f"m{i}"]["cents"]
        guest_cents = [shares[f"g{i}_{k}"]["cents"] for k in range(n)]
        assert main + sum(guest_cents) == pool
        assert all(g == pool // (n + 1) for g in guest_cents)
        assert 0 <= main - pool // (n + 1) <= n
