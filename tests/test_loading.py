"""Raw exports are converted to the declared types on load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cadenza.functions.conform import date_from_text, seconds_from_clock
from cadenza.plans.changes import load_table
from cadenza.sources.tables import read_table


def test_text_months_and_dates_become_dates(spark):
    texts = ["Jan 2025", " Dec 1999 ", "2025-02", "2025-03-15", "1770-06-01", None, "sometime"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(date_from_text("t").alias("d"))
    assert [r.d for r in df.collect()] == [
        dt.date(2025, 1, 1),
        dt.date(1999, 12, 1),
        dt.date(2025, 2, 1),
        dt.date(2025, 3, 15),
        dt.date(1770, 6, 1),
        None,
        None,
    ]


def test_clock_durations_become_seconds(spark):
    texts = ["0:3:30", "3:30", "45", "1:00:00", "03:05.9", "", "1:2:3:4", "a:10", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(seconds_from_clock("t").alias("s"))
    assert [r.s for r in df.collect()] == [210, 210, 45, 3600, 185, None, None, None, None]


RAW_SONGS = (
    "song_id string, title string, album_id string, current_plays int, royalty_rate double, "
    "is_royalty_paid int, release_date string, duration_s string, extra string"
)


def write_raw_songs(spark, root, rows):
    spark.createDataFrame(rows, RAW_SONGS).coalesce(1).write.mode("overwrite").parquet(f"{root}/songs.parquet")


def test_raw_songs_load_into_the_declared_schema(spark, work_dir):
    raw, clean = f"{work_dir}/raw", f"{work_dir}/clean"
    # Made-up raw export: text dates, clock durations, 0/1 flags, no language column, one exact repeat.
    rows = [
        ("s1", "One", "al1", 10, 0.25, 1, "Mar 2024", "0:3:30", "x"),
        ("s2", "Two", "al1", 0, 1.5, 0, "2023-11-05", "4:05", None),
        ("s2", "Two", "al1", 0, 1.5, 0, "2023-11-05", "4:05", None),
        ("s3", "Three", "al2", 7, 0.1, 0, "1770-01-01", None, "y"),
    ]
    write_raw_songs(spark, raw, rows)
    assert load_table(spark, "songs", raw, clean, RAW_SONGS) == ("songs", 4, 3)
    songs = read_table(spark, clean, "songs")
    got = sorted(tuple(r) for r in songs.collect())
    assert got == [
        ("s1", "One", "al1", 10, Decimal("0.25"), True, dt.date(2024, 3, 1), None, 210),
        ("s2", "Two", "al1", 0, Decimal("1.50"), False, dt.date(2023, 11, 5), None, 245),
        ("s3", "Three", "al2", 7, Decimal("0.10"), False, dt.date(1770, 1, 1), None, None),
    ]


def test_unreadable_raw_value_stops_the_load(spark, work_dir):
    raw, clean = f"{work_dir}/raw", f"{work_dir}/clean"
    write_raw_songs(spark, raw, [("s1", "One", "al1", 1, 0.25, 1, "the first of May", "1:00", None)])
    with pytest.raises(Exception, match="songs.release_date"):
        load_table(spark, "songs", raw, clean, RAW_SONGS)
