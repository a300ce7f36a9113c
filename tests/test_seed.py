"""Known answers on the small seed catalogue, and the edge cases around them."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cadenza.operators import catalog, changes, integrity, reports, settlement
from cadenza.operators.analytics import artist_payouts_from_plays, label_royalties_from_plays
from cadenza.operators.reports import song_plays_in_month
from cadenza.plans import close
from cadenza.sources.tables import Tables

from . import seed

OPEN = "2025-01-01"


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, None, seed.frames(spark))


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_subscription_revenue(t):
    assert settlement.subscription_revenue(t["users"], OPEN).first()["amount"] == D("20.00")


def test_no_active_users_collect_zero(spark):
    users = seed.frames(spark, users=[(*r[:3], False, *r[4:]) for r in seed.ROWS["users"]])["users"]
    assert settlement.subscription_revenue(users, OPEN).first()["amount"] == D("0.00")


def test_host_payouts(t):
    got = settlement.host_payouts(t["podcast_episodes"], t["runs"], t["podcast_hosts"], OPEN)
    assert as_map(got, "earner_id", "amount") == {"ph6001": D("10000.00")}


def test_label_royalties(t):
    got = settlement.label_royalties(t["record_labels"], t["artists"], t["sings"], t["songs"], OPEN)
    assert as_map(got, "earner_id", "amount") == {"rl3001": D("150.00"), "rl3002": D("30.00")}


def test_artist_payouts(t):
    got = settlement.artist_payouts(t["artists"], t["sings"], t["songs"], t["collaborates"], OPEN)
    assert as_map(got, "artist_id", "amount") == {"ar2001": D("70.00"), "ar2002": D("56.00")}


def test_artist_payouts_on_logged_plays_match_seeded_history(t):
    plays = song_plays_in_month(t["song_logs"], seed.FEB)
    got = artist_payouts_from_plays(t["artists"], t["sings"], t["songs"], t["collaborates"], plays, seed.FEB)
    assert as_map(got, "artist_id", "amount") == {"ar2001": D("8.40"), "ar2002": D("1547.00")}
    january = song_plays_in_month(t["song_logs"], seed.JAN)
    got = artist_payouts_from_plays(t["artists"], t["sings"], t["songs"], t["collaborates"], january, seed.JAN)
    # The stored January history says 703.50 for ar2002; the split rule gives 773.50.
    assert as_map(got, "artist_id", "amount") == {"ar2001": D("4.20"), "ar2002": D("773.50")}


def test_label_royalties_follow_logged_plays_when_given(t):
    plays = song_plays_in_month(t["song_logs"], seed.JAN)
    got = label_royalties_from_plays(t["record_labels"], t["artists"], t["sings"], t["songs"], plays, seed.JAN)
    assert as_map(got, "earner_id", "amount")["rl3001"] == D("11.00")


def test_reports(t):
    e = t["ledger_entries"]
    assert reports.service_revenue_total(e).first()["total"] == D("129666.00")
    assert as_map(reports.service_revenue_annual(e), "year", "total") == {2023: D("129666.00")}
    assert as_map(reports.label_payments(e, t["record_labels"], "total"), "earner_id", "total") == {
        "rl3001": D("19.80"),
        "rl3002": D("1980.00"),
    }
    assert as_map(reports.host_payments(e, t["podcast_hosts"], "annual"), "earner_id", "total") == {"ph6001": D("90.00")}
    assert as_map(reports.artist_payments(e, "total"), "artist_id", "total") == {
        "ar2001": D("25.20"),
        "ar2002": D("4571.00"),
    }


def test_report_grains_agree(t):
    e = t["ledger_entries"]
    report = reports.financial_report(e, t["record_labels"], t["podcast_hosts"])
    by_grain = report.groupBy("party_type", "party_id", "grain").agg(F.sum("total").alias("s")).collect()
    sums: dict = {}
    for r in by_grain:
        sums.setdefault((r["party_type"], r["party_id"]), {})[r["grain"]] = r["s"]
    assert sums and all(len(set(v.values())) == 1 and len(v) == 3 for v in sums.values())


def test_repeated_entries_count_once(spark):
    rows = seed.ledger_rows()
    e = seed.frames(spark, ledger_entries=rows + rows[:3])["ledger_entries"]
    assert reports.service_revenue_total(e).first()["total"] == D("129666.00")


def test_play_counts(t):
    logs = t["song_logs"]
    artist = {(r["artist_id"], r["month"].month): r["plays"] for r in reports.artist_plays_monthly(logs, t["sings"]).collect()}
    assert [artist[("ar2001", m)] for m in (1, 2, 3)] == [110, 220, 330]
    assert [artist[("ar2002", m)] for m in (1, 2, 3)] == [11000, 22000, 33000]
    album = {(r["album_id"], r["month"].month): r["plays"] for r in reports.album_plays_monthly(logs, t["songs"]).collect()}
    assert [album[("al4001", m)] for m in (1, 2, 3)] == [110, 220, 330]


def test_lookups(t):
    songs = catalog.songs_by_artist(t["artists"], t["sings"], t["songs"], ["ar2002"])
    assert sorted(r["song_id"] for r in songs.collect()) == ["s1003", "s1004"]
    on_album = catalog.songs_by_album(t["songs"], t["albums"], ["al4001"])
    assert sorted(r["song_id"] for r in on_album.collect()) == ["s1001", "s1002"]
    episodes = catalog.episodes_by_podcast(t["podcast_episodes"], ["p5001", "p-none"], keep_empty=True)
    assert sorted((r["podcast_id"], r["episode_id"] or "") for r in episodes.collect()) == [
        ("p-none", ""),
        ("p5001", "pe7001"),
        ("p5001", "pe7002"),
    ]
    by_host = catalog.episodes_by_host(t["runs"], t["podcast_episodes"], ["ph6001"])
    assert sorted(r["episode_id"] for r in by_host.collect()) == ["pe7001", "pe7002"]


def test_name_lookup_ignores_case_and_treats_quotes_as_data(spark):
    artists = seed.ROWS["artists"] + [("ar2003", "rl3001", "O'Brien  ", True, 1, None, None, None)]
    t = seed.frames(spark, artists=artists, sings=seed.ROWS["sings"] + [("ar2003", "s1001")])
    got = catalog.songs_by_artist_name(t["artists"], t["sings"], t["songs"], ["ARTIST one", "o'brien", "x' OR '1'='1"])
    assert sorted((r["artist_id"], r["song_id"]) for r in got.collect()) == [
        ("ar2001", "s1001"),
        ("ar2001", "s1002"),
        ("ar2003", "s1001"),
    ]


def test_label_without_artists_gets_zero_and_two_main_artists_count_twice(spark):
    labels = seed.ROWS["record_labels"] + [("rl3003", "Empty Label", None)]
    sings = seed.ROWS["sings"] + [("ar2002", "s1001")]
    t = seed.frames(spark, record_labels=labels, sings=sings)
    got = as_map(settlement.label_royalties(t["record_labels"], t["artists"], t["sings"], t["songs"], OPEN), "earner_id", "amount")
    assert got == {"rl3001": D("150.00"), "rl3002": D("80.00"), "rl3003": D("0.00")}


def test_three_way_split_gives_remainder_to_main_artist(spark):
    songs = [("s9", "Tiny", "al4001", 10, D("0.10"), True, seed.JAN, None, None)]
    collaborates = [("ar2001", "ar2002", "s9"), ("ar2001", "ar9", "s9")]
    t = seed.frames(spark, songs=songs, sings=[("ar2001", "s9")], collaborates=collaborates)
    lines = settlement.royalty_lines(t["artists"], t["sings"], t["songs"], OPEN)
    got = as_map(settlement.artist_shares(lines, t["collaborates"], "1.0"), "artist_id", "amount")
    assert got == {"ar2001": D("0.34"), "ar2002": D("0.33"), "ar9": D("0.33")}


def test_co_hosts_each_paid_in_full_and_null_ads_count_zero(spark):
    hosts = seed.ROWS["podcast_hosts"] + [("ph6002", "Dee", "Cohost", "dee@example.test", None, None, D("100.00"), D("10.00"))]
    episodes = seed.ROWS["podcast_episodes"] + [("pe7003", "Three", "p5001", None, 3, None, None), ("pe7004", "Four", "p5001", None, 0, None, None)]
    t = seed.frames(spark, podcast_hosts=hosts, podcast_episodes=episodes, runs=seed.ROWS["runs"] + [("ph6002", "p5001"), ("ph404", "p5001")])
    got = as_map(settlement.host_payouts(t["podcast_episodes"], t["runs"], t["podcast_hosts"], OPEN), "earner_id", "amount")
    assert got == {"ph6001": D("20600.00"), "ph6002": D("430.00")}


def test_large_payout_is_exact(spark):
    songs = [("s1001", "Hit", "al4001", 123456789, D("0.10"), False, seed.JAN, None, None)]
    t = seed.frames(spark, songs=songs, sings=[("ar2001", "s1001")])
    got = as_map(settlement.label_royalties(t["record_labels"], t["artists"], t["sings"], t["songs"], OPEN), "earner_id", "amount")
    assert got["rl3001"] == D("12345678.90")


def test_key_and_reference_checks_find_injected_faults(spark):
    artists = seed.ROWS["artists"] + [seed.ROWS["artists"][0], ("ar2009", "rl-missing", "Lost", True, 0, None, None, None)]
    t = seed.frames(spark, artists=artists)
    pk = {(r["table_name"], r["key_value"]): r["n"] for r in integrity.primary_key_violations(t).collect()}
    assert pk == {("artists", "ar2001"): 2}
    fk = {(r["table_name"], r["column_name"], r["value"]): r["n"] for r in integrity.foreign_key_orphans(t).collect()}
    assert fk == {("artists", "label_id", "rl-missing"): 1}
    rules = {(r["table_name"], r["column_name"], r["rule"]): r["n"] for r in integrity.column_rule_violations(t).collect()}
    assert rules[("artists", "primary_genre", "max_length")] == 0
    assert ("artists", "primary_genre", "not_null") not in rules


def test_deleting_a_sung_song_is_refused(t):
    kept, statuses = changes.delete_rows(
        t["songs"], t["songs"].where(F.col("song_id").isin("s1001")).select("song_id"), ["song_id"],
        [(t["sings"], ["song_id"]), (t["collaborates"], ["song_id"])],
    )
    assert as_map(statuses, "song_id", "status") == {"s1001": "blocked"}
    assert kept.count() == 4


def test_rekey_reaches_artists_and_pays(t, spark):
    mapping = spark.createDataFrame([("rl3001", "lab3001")], "old string, new string")
    labels, _ = changes.rekey(t["record_labels"], "earner_id", mapping)
    artists, _ = changes.rekey(t["artists"], "label_id", mapping)
    entries, flag = changes.rekey(t["ledger_entries"], "party_id", mapping, F.col("ledger") == "pays")
    assert sorted(r["earner_id"] for r in labels.collect()) == ["lab3001", "rl3002"]
    assert as_map(artists, "artist_id", "label_id")["ar2001"] == "lab3001"
    assert entries.where(flag).count() == 3


def test_upsert_adds_to_existing_rows(spark):
    ledger = spark.createDataFrame([("a", D("1.00")), ("b", D("2.00"))], "k string, amount decimal(18,2)")
    delta = spark.createDataFrame([("a", D("0.50")), ("c", D("3.00"))], "k string, amount decimal(18,2)")
    got = as_map(changes.upsert_add(ledger, delta, ["k"]), "k", "amount")
    assert got == {"a": D("1.50"), "b": D("2.00"), "c": D("3.00")}


def test_close_new_month_rerun_and_second_run(spark, work_dir):
    root = seed.write_seed(spark, f"{work_dir}/tables")
    ledgers = f"{work_dir}/ledgers"
    first = close.run_close(spark, root, ledgers, OPEN, "r1")
    revenue = first.where(F.col("ledger") == "service_revenue").first()["amount"]
    assert revenue == D("-10160.00")
    first_rows = sorted(map(tuple, first.collect()))
    assert len(first_rows) == 1 + 2 + 2 + 1
    again = close.run_close(spark, root, ledgers, OPEN, "r1")
    assert sorted(map(tuple, again.collect())) == first_rows
    close.run_close(spark, root, ledgers, OPEN, "r2")
    history = Tables(spark, root)["ledger_entries"]
    balances = close.ledger_balances(history, close.read_postings(spark, ledgers))
    month_revenue = balances.where((F.col("ledger") == "service_revenue") & (F.col("month") == F.lit(OPEN).cast("date")))
    assert month_revenue.first()["amount"] == D("-20320.00")


def test_close_into_a_month_with_history(spark, work_dir):
    root = seed.write_seed(spark, f"{work_dir}/tables")
    ledgers = f"{work_dir}/ledgers"
    postings = close.run_close(spark, root, ledgers, "2023-04-01", "close-2023-04")
    balances = close.ledger_balances(Tables(spark, root)["ledger_entries"], postings)
    april = balances.where((F.col("ledger") == "service_revenue") & (F.col("month") == F.lit("2023-04-01").cast("date")))
    assert april.first()["amount"] == D("112840.00")
    twice = close.ledger_balances(Tables(spark, root)["ledger_entries"], postings.unionByName(postings))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, balances.collect()))


def test_close_refuses_ambiguous_keys(spark, work_dir):
    songs = seed.ROWS["songs"] + [("s1001", "Song One again", "al4001", 1, D("0.20"), False, seed.JAN, None, None)]
    root = seed.write_seed(spark, f"{work_dir}/tables", songs=songs)
    with pytest.raises(close.CloseRefused):
        close.run_close(spark, root, f"{work_dir}/ledgers", OPEN, "r1")


def test_close_counts_repeated_rows_once(spark, work_dir):
    once = seed.write_seed(spark, f"{work_dir}/once")
    repeated = {name: seed.ROWS[name] * 2 for name in ("songs", "sings", "runs", "podcast_episodes")}
    twice = seed.write_seed(spark, f"{work_dir}/twice", **repeated)
    rows = [sorted(map(str, close.run_close(spark, root, f"{root}-ledgers", OPEN, "r1").collect())) for root in (once, twice)]
    assert rows[0] == rows[1]


def test_close_refuses_a_run_of_another_month(spark, work_dir):
    root = seed.write_seed(spark, f"{work_dir}/tables")
    close.run_close(spark, root, f"{work_dir}/ledgers", OPEN, "r1")
    with pytest.raises(close.CloseRefused):
        close.run_close(spark, root, f"{work_dir}/ledgers", "2023-04-01", "r1")


def test_podcast_with_episodes_keeps_its_id(spark, work_dir):
    from cadenza.plans import changes as change_jobs

    runs = seed.ROWS["runs"] + [("ph6001", "p5002")]
    root = seed.write_seed(spark, f"{work_dir}/tables", runs=runs)
    mapping = spark.createDataFrame([("p5001", "pod-1"), ("p5002", "pod-2")], "old string, new string")
    statuses = change_jobs.rekey_podcasts(spark, root, mapping, f"{work_dir}/out")
    assert as_map(statuses, "old", "status") == {"p5001": "refused_has_episodes", "p5002": "renamed"}
    renamed = Tables(spark, f"{work_dir}/out")["runs"]
    assert sorted(r["podcast_id"] for r in renamed.collect()) == ["p5001", "pod-2"]


def test_appends_check_the_declared_references(spark, work_dir):
    from cadenza.plans import changes as change_jobs

    root = seed.write_seed(spark, f"{work_dir}/tables")
    artists = spark.createDataFrame(
        [
            ("ar2003", "rl3002", "Artist Three", True, 10, None, None, None),
            ("ar2004", "rl9999", "Artist Four", True, 10, None, None, None),
            ("ar2001", "rl3001", "Artist One again", True, 10, None, None, None),
        ],
        Tables(spark, root)["artists"].schema,
    )
    statuses = change_jobs.append_to_table(spark, root, "artists", artists, f"{work_dir}/artists")
    assert as_map(statuses, "artist_id", "status") == {
        "ar2003": "appended", "ar2004": "orphan_label", "ar2001": "duplicate_key"
    }
    assert Tables(spark, f"{work_dir}/artists")["artists"].count() == 3
    credits = spark.createDataFrame(
        [("ar2001", "s1001"), ("ar2001", "s1003"), ("ar2003", "s1001"), ("ar2001", "s9999")],
        "artist_id string, song_id string",
    )
    statuses = change_jobs.append_to_table(spark, root, "sings", credits, f"{work_dir}/sings")
    assert sorted(map(tuple, statuses.collect())) == [
        ("ar2001", "s1001", "duplicate_key"),
        ("ar2001", "s1003", "appended"),
        ("ar2001", "s9999", "orphan_song"),
        ("ar2003", "s1001", "orphan_artist"),
    ]
    assert Tables(spark, f"{work_dir}/sings")["sings"].count() == 5
    with pytest.raises(ValueError):
        change_jobs.append_to_table(spark, root, "ledger_entries", Tables(spark, root)["ledger_entries"])


def test_deletes_refuse_rows_still_referred_to(spark, work_dir):
    from cadenza.plans import changes as change_jobs

    root = seed.write_seed(spark, f"{work_dir}/tables")
    keys = spark.createDataFrame([("ph6001",), ("ph6999",)], "earner_id string")
    statuses = change_jobs.delete_from_table(spark, root, "podcast_hosts", keys, f"{work_dir}/hosts")
    assert as_map(statuses, "earner_id", "status") == {"ph6001": "blocked", "ph6999": "deleted"}
    assert Tables(spark, f"{work_dir}/hosts")["podcast_hosts"].count() == 1
    keys = spark.createDataFrame([("pe7001",)], "episode_id string")
    statuses = change_jobs.delete_from_table(spark, root, "podcast_episodes", keys, f"{work_dir}/episodes")
    assert as_map(statuses, "episode_id", "status") == {"pe7001": "deleted"}
    assert [r.episode_id for r in Tables(spark, f"{work_dir}/episodes")["podcast_episodes"].collect()] == ["pe7002"]
    keys = spark.createDataFrame([("rl3001",)], "earner_id string")
    statuses = change_jobs.delete_from_table(spark, root, "record_labels", keys, f"{work_dir}/labels")
    assert as_map(statuses, "earner_id", "status") == {"rl3001": "blocked"}


def test_updates_set_values_and_refuse_conflicts(spark, work_dir):
    from cadenza.plans import changes as change_jobs

    root = seed.write_seed(spark, f"{work_dir}/tables")
    cities = spark.createDataFrame(
        [("ph6001", "Othertown"), ("ph6001", "Othertown"), ("ph6999", "Nowhere")], "earner_id string, city string"
    )
    hosts = change_jobs.update_table(spark, root, "podcast_hosts", cities, f"{work_dir}/hosts")
    assert [(r.earner_id, r.city, r.flat_fee) for r in hosts.collect()] == [("ph6001", "Othertown", D("5000.00"))]
    listeners = spark.createDataFrame([("ar2002", None)], "artist_id string, monthly_listeners long")
    artists = change_jobs.update_table(spark, root, "artists", listeners, f"{work_dir}/artists")
    assert as_map(artists, "artist_id", "monthly_listeners") == {"ar2001": 1000, "ar2002": None}
    clash = spark.createDataFrame([("ar2001", 1), ("ar2001", 2)], "artist_id string, monthly_listeners long")
    with pytest.raises(ValueError, match="conflicting"):
        change_jobs.update_table(spark, root, "artists", clash, f"{work_dir}/clash")


def test_increments_add_up_per_key(spark, work_dir):
    from cadenza.plans import changes as change_jobs

    root = seed.write_seed(spark, f"{work_dir}/tables")
    deltas = spark.createDataFrame([("pe7001", 5), ("pe7001", 7), ("pe7999", 1)], "episode_id string, delta long")
    got = change_jobs.increment_table(spark, root, "podcast_episodes", "listen_count", deltas, f"{work_dir}/out")
    assert as_map(got, "episode_id", "listen_count") == {"pe7001": 112, "pe7002": 200}
    with pytest.raises(ValueError):
        change_jobs.increment_table(spark, root, "podcast_episodes", "title", deltas)


def test_counters_from_logs_keep_one_row_per_song_row(spark, work_dir):
    from cadenza.plans import changes as change_jobs

    songs = seed.ROWS["songs"] + [seed.ROWS["songs"][0]]
    root = seed.write_seed(spark, f"{work_dir}/tables", songs=songs)
    got = change_jobs.set_song_plays_from_logs(spark, root, f"{work_dir}/out", month="2023-01-01")
    assert sorted(r.song_id for r in got.collect()) == ["s1001", "s1001", "s1002", "s1003", "s1004"]


def test_rekey_refuses_one_id_mapped_twice(spark, work_dir):
    from cadenza.plans import changes as change_jobs

    root = seed.write_seed(spark, f"{work_dir}/tables")
    mapping = spark.createDataFrame([("rl3001", "a"), ("rl3001", "b"), ("rl3002", "c")], "old string, new string")
    with pytest.raises(ValueError, match="rl3001"):
        change_jobs.rekey_labels(spark, root, mapping, f"{work_dir}/out")


def test_rekey_follows_every_reference_to_an_artist(spark, work_dir):
    from cadenza.plans import changes as change_jobs

    root = seed.write_seed(spark, f"{work_dir}/tables")
    mapping = spark.createDataFrame([("ar2002", "art-2"), ("ar9999", "art-9")], "old string, new string")
    counts = change_jobs.rekey_table(spark, root, "artists", mapping, f"{work_dir}/out")
    got = {(r.table_name, r.column_name): r.rows_changed for r in counts.collect()}
    history = Tables(spark, root)["ledger_entries"]
    artist_entries = history.where((F.col("ledger") == "pays_artists") & (F.col("party_id") == "ar2002")).count()
    assert got == {
        ("artists", "artist_id"): 1,
        ("sings", "artist_id"): 2,
        ("collaborates", "main_artist_id"): 0,
        ("collaborates", "guest_artist_id"): 1,
        ("ledger_entries", "party_id"): artist_entries,
    }
    out = Tables(spark, f"{work_dir}/out")
    assert [tuple(r) for r in out["collaborates"].collect()] == [("ar2001", "art-2", "s1002")]
    assert sorted(r.artist_id for r in out["artists"].collect()) == ["ar2001", "art-2"]


def test_rekey_refuses_a_taken_id(spark, work_dir):
    from cadenza.plans import changes as change_jobs

    root = seed.write_seed(spark, f"{work_dir}/tables")
    taken = spark.createDataFrame([("ar2002", "ar2001")], "old string, new string")
    with pytest.raises(ValueError, match="ar2001"):
        change_jobs.rekey_table(spark, root, "artists", taken, f"{work_dir}/a")
    swap = spark.createDataFrame([("ar2002", "ar2001"), ("ar2001", "ar2002")], "old string, new string")
    counts = change_jobs.rekey_table(spark, root, "artists", swap, f"{work_dir}/b")
    assert {(r.table_name, r.column_name): r.rows_changed for r in counts.collect()}[("artists", "artist_id")] == 2
