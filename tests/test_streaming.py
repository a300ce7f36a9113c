"""Streams give the batch answer whatever the batch boundaries, re-deliveries or restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cadenza.operators.reports import ledger_history, song_plays_monthly
from cadenza.plans import streams
from cadenza.sources.tables import read_table
from cadenza.streaming import deliveries, deltas, ledger, play_logs, totals

from .support import assert_same_rows, data_dir, duck, normalise


def split_into_files(table: pa.Table, folder: str, parts: int, seed: int) -> list[str]:
    """Shuffle the rows and write them as ``parts`` files; returns the file paths in order."""
    import numpy as np

    order = np.random.default_rng(seed).permutation(table.num_rows)
    shuffled = table.take(pa.array(order))
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(np.array_split(np.arange(shuffled.num_rows), parts)):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(shuffled.take(pa.array(chunk)), path)
        paths.append(path)
    return paths


def test_play_totals_survive_batches_redelivery_and_restart(spark, work_dir):
    source = pq.read_table(os.path.join(data_dir("odd"), "song_logs.parquet"))
    incoming = f"{work_dir}/incoming"
    files = split_into_files(source, f"{work_dir}/staged", 6, seed=7)
    os.makedirs(incoming)
    for path in files[:3]:
        os.link(path, os.path.join(incoming, os.path.basename(path)))
    out = f"{work_dir}/out"
    play_logs.ingest_play_reports(spark, incoming, out, files_per_batch=1)
    for path in files[3:]:
        os.link(path, os.path.join(incoming, os.path.basename(path)))
    # A feed delivers an earlier file's rows again under a new name.
    pq.write_table(pq.read_table(files[0]), os.path.join(incoming, "part-redelivered.parquet"))
    play_logs.ingest_play_reports(spark, incoming, out, files_per_batch=2)

    logs = read_table(spark, data_dir("odd"), "song_logs")
    want = song_plays_monthly(logs)
    got = play_logs.ingested_totals(spark, out).select("song_id", "month", "plays")
    assert normalise(got.collect()) == normalise(want.collect())

    on_time = play_logs.on_time_totals(spark, out)
    assert_same_rows(on_time, duck(data_dir("odd")), streams.STREAM_SONG_PLAY_TOTALS_SQL)
    late = play_logs.late_reports(spark, out)
    assert on_time.count() > 0 and late.count() > 0
    total_late = on_time.agg({"late_rows": "sum"}).first()[0]
    assert total_late <= late.count()


def test_ledger_balances_count_redelivered_entries_once(spark, work_dir):
    source = pq.read_table(os.path.join(data_dir("odd"), "ledger_entries.parquet"))
    incoming = f"{work_dir}/incoming"
    split_into_files(source, incoming, 4, seed=3)
    out = f"{work_dir}/out"
    ledger.stream_ledger_postings(spark, incoming, out, files_per_batch=1)
    pq.write_table(source.slice(0, 200), os.path.join(incoming, "part-again.parquet"))
    ledger.stream_ledger_postings(spark, incoming, out, files_per_batch=1)

    history = ledger_history(read_table(spark, data_dir("odd"), "ledger_entries"))
    want = history.groupBy("ledger", "party_id", "month").agg({"amount": "sum", "entry_id": "count"})
    got = ledger.ledger_balances(spark, out)
    assert normalise(got.select("ledger", "party_id", "month", "amount", "entries").collect()) == normalise(
        want.select("ledger", "party_id", "month", "sum(amount)", "count(entry_id)").collect()
    )


def test_replayed_batch_replaces_its_own_seen_rows(spark, work_dir):
    from datetime import datetime

    from pyspark.sql import functions as F

    from cadenza.streaming.deltas import DAY, arrival_day, unseen_rows, write_seen_rows

    seen_root = f"{work_dir}/seen"
    schema = "song_id string, logged_at timestamp"
    first = spark.createDataFrame(
        [("s1", datetime(2025, 1, 31, 23, 0)), ("s2", datetime(2025, 2, 1, 1, 0)), ("s4", None)], schema
    ).withColumn(DAY, arrival_day("logged_at"))
    write_seen_rows(first, ["song_id", "logged_at"], seen_root, 0)
    months = sorted(p for p in os.listdir(seen_root) if p.startswith("_day_month="))
    assert months == ["_day_month=1970-01-01", "_day_month=2025-01-01", "_day_month=2025-02-01"]

    # Batch 1 repeats s1 and the untimed s4 and adds s3; it runs twice, as after a failure before its commit.
    second = spark.createDataFrame(
        [("s1", datetime(2025, 1, 31, 23, 0)), ("s3", datetime(2025, 2, 2, 0, 0)), ("s4", None)], schema
    ).withColumn(DAY, arrival_day("logged_at"))
    for _ in range(2):
        new = unseen_rows(spark, second, ["song_id", "logged_at"], seen_root, 1)
        assert sorted(r.song_id for r in new.collect()) == ["s3"]
        write_seen_rows(new, ["song_id", "logged_at"], seen_root, 1)

    everything = spark.read.option("basePath", seen_root).parquet(seen_root)
    counts = everything.groupBy("song_id").agg(F.count("*").alias("n")).collect()
    assert sorted((r.song_id, r.n) for r in counts) == [("s1", 1), ("s2", 1), ("s3", 1), ("s4", 1)]


@pytest.mark.parametrize("newest_first", [False, True])
def test_deliveries_survive_batches_and_a_restart_in_any_order(spark, work_dir, newest_first):
    source = pq.read_table(os.path.join(data_dir("odd"), "play_deliveries.parquet")).sort_by("delivered_at")
    incoming, out = f"{work_dir}/incoming", f"{work_dir}/out"
    os.makedirs(incoming)
    part = source.num_rows // 4 + 1
    for i in range(4):
        path = f"{incoming}/part-{i}.parquet"
        pq.write_table(source.slice((3 - i if newest_first else i) * part, part), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        if i % 2:  # two files a run, one file a batch
            deliveries.stream_deliveries(spark, incoming, out, files_per_batch=1)
    got = deliveries.delivered_totals(spark, out)
    assert_same_rows(got, duck(data_dir("odd")), streams.STREAM_SONG_PLAY_TOTALS_WATERMARKED_SQL)


def test_a_batch_rewrites_only_its_months_and_a_replay_changes_nothing(spark, work_dir):
    from datetime import date

    path = f"{work_dir}/totals"
    schema = spark.createDataFrame([], "song_id string, n long, month date").schema

    def merge(batch_id, *rows):
        totals.merge_totals(spark.createDataFrame(list(rows), schema), path, batch_id, ["song_id", "month"], ["n"])
        return sorted(tuple(r) for r in totals.month_totals(spark, path, schema).collect())

    january, february = date(2025, 1, 1), date(2025, 2, 1)
    merge(0, ("a", 1, january), ("b", 2, february))
    untouched = os.stat(f"{path}/month=2025-02-01/_slot=0").st_mtime_ns
    want = [("a", 11, january), ("b", 2, february), ("c", 5, january)]
    for _ in range(2):
        assert merge(1, ("a", 10, january), ("c", 5, january)) == want
    assert merge(2, ("a", 1, january)) == [("a", 12, january), *want[1:]]
    assert os.stat(f"{path}/month=2025-02-01/_slot=0").st_mtime_ns == untouched
    assert len(totals.month_totals(spark, path, schema, [january]).collect()) == 2


def test_finished_months_are_written_once_their_grace_period_has_passed(spark, work_dir):
    from datetime import date, datetime

    def deliver(name, *rows):
        spark.createDataFrame(list(rows), "song_id string, play_count long, month date, logged_at timestamp").coalesce(1).write.parquet(f"{work_dir}/{name}")
        os.makedirs(f"{work_dir}/in", exist_ok=True)
        file = next(f for f in os.listdir(f"{work_dir}/{name}") if f.endswith(".parquet"))
        os.link(f"{work_dir}/{name}/{file}", f"{work_dir}/in/{name}.parquet")
        play_logs.ingest_play_reports(spark, f"{work_dir}/in", f"{work_dir}/out")
        return sorted(tuple(r)[:4] for r in play_logs.finished_months(spark, f"{work_dir}/out").collect())

    january, february = date(2025, 1, 1), date(2025, 2, 1)
    assert deliver("one", ("a", 5, january, datetime(2025, 1, 9)), ("a", 1, february, datetime(2025, 2, 9))) == []
    assert deliver("two", ("a", 7, january, datetime(2025, 3, 3))) == [("a", 5, 1, 2)]
    assert deliver("three", ("a", 2, january, datetime(2025, 1, 10))) == [("a", 7, 1, 3)]


def test_batches_are_bounded_by_default(spark, work_dir, monkeypatch):
    source = pq.read_table(os.path.join(data_dir("odd"), "song_logs.parquet"))
    split_into_files(source, f"{work_dir}/incoming", 3, seed=1)
    monkeypatch.setattr(deltas, "BATCH_BYTES", 1)
    play_logs.ingest_play_reports(spark, f"{work_dir}/incoming", f"{work_dir}/out")
    assert len([f for f in os.listdir(f"{work_dir}/out/late_play_reports") if f.startswith("batch_id")]) == 3
    got = play_logs.ingested_totals(spark, f"{work_dir}/out").select("song_id", "month", "plays")
    want = song_plays_monthly(read_table(spark, data_dir("odd"), "song_logs"))
    assert normalise(got.collect()) == normalise(want.collect())
