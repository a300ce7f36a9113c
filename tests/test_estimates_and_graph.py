"""Jobs without a SQL statement: checked against brute force or their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from cadenza.operators import analytics, graph
from cadenza.operators.reports import song_plays_monthly
from cadenza.sources.tables import Tables

from .support import data_dir
from .test_plans import plan_text


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def t(spark, request):
    return Tables(spark, data_dir(request.param))


def brute_force_clusters(artists, collaborates, sings):
    nodes = {r["artist_id"] for r in artists.select("artist_id").collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        if a in nodes and b in nodes and a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)

    for r in collaborates.collect():
        union(r["main_artist_id"], r["guest_artist_id"])
    by_song = defaultdict(list)
    for r in sings.collect():
        by_song[r["song_id"]].append(r["artist_id"])
    for singers in by_song.values():
        for a in singers:
            for b in singers:
                union(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    return {n: (min(m), len(m)) for m in members.values() for n in m}


def test_clusters_match_union_find(t):
    got = graph.collaboration_clusters(t["artists"], t["collaborates"], t["sings"]).collect()
    want = brute_force_clusters(t["artists"], t["collaborates"], t["sings"])
    assert {r["artist_id"]: (r["cluster_id"], r["cluster_size"]) for r in got} == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i + 1:04d}", f"n{i:04d}") for i in range(300)], "src string, dst string")
    comps = graph.connected_components(edges).collect()
    assert {r["component"] for r in comps} == {"n0000"} and len(comps) == 301


def test_components_of_few_and_many_links(spark, monkeypatch):
    """A short list of links is not shuffled; a long one is, with the same components."""
    edges = spark.range(2, 600, numPartitions=8).selectExpr("id AS src", "CASE WHEN id % 7 > 1 THEN id - 1 ELSE id DIV 9 END AS dst")
    few = graph.connected_components(edges)
    assert "Exchange" not in plan_text(few, "simple")
    monkeypatch.setattr(graph, "LINKS_TOGETHER", 0)
    many = graph.connected_components(edges)
    assert "Exchange" in plan_text(many, "simple")
    assert sorted(few.collect()) == sorted(many.collect())


def test_distinct_song_estimates_within_five_percent(t):
    logs = t["song_logs"]
    exact = {}
    for r in logs.select("month", "song_id").distinct().groupBy("month").count().collect():
        exact[r["month"]] = r["count"]
    got = {r["month"]: r["songs"] for r in analytics.approx_distinct_songs_by_month(logs).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_rank_tolerance(t):
    plays = song_plays_monthly(t["song_logs"]).toPandas()
    got = {r["month"]: r for r in analytics.approx_monthly_play_quantiles(t["song_logs"]).collect()}
    for month, group in plays.groupby("month"):
        values = np.sort(group["plays"].to_numpy())
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[month][col]
            ranks = np.nonzero(values == v)[0] + 1
            assert ranks.size and min(abs(ranks - target)) <= 0.01 * n + 1e-9, (month, col)


@pytest.mark.parametrize("history_months", [None, 6])
def test_forecast_matches_least_squares(t, history_months):
    window = {"history_months": history_months} if history_months else {}  # the default is the whole history
    got = {r["song_id"]: r for r in analytics.forecast_song_plays(t["song_logs"], t["songs"], **window).collect()}
    plays = analytics.catalogue_song_plays(t["song_logs"], t["songs"]).toPandas()
    last = plays["month"].max()
    months = sorted(plays["month"].unique())[-(history_months or 0) :]
    k = len(months)
    assert months[-1] == last
    index = {m: i + 1 for i, m in enumerate(months)}
    series = defaultdict(lambda: np.zeros(k))
    for row in plays.itertuples():
        months_of_song = series[row.song_id]  # every song ever played has a forecast
        if row.month in index:
            months_of_song[index[row.month] - 1] = row.plays
    assert set(got) == set(series)
    ts = np.arange(1, k + 1)
    for song, y in series.items():
        slope, intercept = np.polyfit(ts, y, 1)
        want = max(0.0, intercept + slope * (k + 1))
        assert abs(got[song]["forecast_plays"] - round(want)) <= 1, song


def test_forecast_is_competitive_with_last_month_on_a_held_out_month(spark, t):
    logs = t["song_logs"]
    plays = analytics.catalogue_song_plays(logs, t["songs"]).toPandas()
    months = sorted(plays["month"].unique())
    held_out = months[-1]
    history = logs.where(logs.month < held_out)
    forecast = {r["song_id"]: r["forecast_plays"] for r in analytics.forecast_song_plays(history, t["songs"], 6).collect()}
    actual = plays[plays["month"] == held_out].set_index("song_id")["plays"].to_dict()
    previous = plays[plays["month"] == months[-2]].set_index("song_id")["plays"].to_dict()
    songs = sorted(set(forecast) | set(actual))
    err_forecast = sum(abs(forecast.get(s, 0) - actual.get(s, 0)) for s in songs)
    err_naive = sum(abs(previous.get(s, 0) - actual.get(s, 0)) for s in songs)
    assert err_forecast <= err_naive
