"""A small hand-made catalogue with known answers.

Two subscribers, two labels with one artist each, four songs (one with a
guest), one host with two episodes and three months of ledger history. The
figures are chosen so every answer can be worked out by hand; every name,
email and phone number is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from cadenza.schemas import SCHEMAS
from cadenza.sources.tables import write_table


def month(y: int, m: int) -> dt.date:
    return dt.date(y, m, 1)


def ts(y: int, m: int, d: int) -> dt.datetime:
    return dt.datetime(y, m, d, 12, 0, 0)


JAN, FEB, MAR, APR = month(2023, 1), month(2023, 2), month(2023, 3), month(2023, 4)

ROWS = {
    "users": [
        ("u1", "Ana", "Made", True, 10, "ana@example.test", dt.date(2022, 5, 1), "svc0"),
        ("u2", "Ben", "Upname", True, 10, "ben@example.test", dt.date(2022, 6, 1), "svc1"),
    ],
    "record_labels": [("rl3001", "First Label", "svc0"), ("rl3002", "Second Label", "svc1")],
    "podcast_hosts": [
        ("ph6001", "Cora", "Host", "cora@example.test", "5550100000", "Sometown", D("5000.00"), D("200.00")),
    ],
    "artists": [
        ("ar2001", "rl3001", "Artist One", True, 1000, "pop", "solo", "XX"),
        ("ar2002", "rl3002", "Artist Two", True, 2000, "rock", "band", "YY"),
    ],
    "albums": [("al4001", "Album One", None, 2, 2020), ("al4002", "Album Two", "deluxe", 2, 2021)],
    "songs": [
        ("s1001", "Song One", "al4001", 500, D("0.10"), False, dt.date(2020, 1, 1), "en", 200),
        ("s1002", "Song Two", "al4001", 1000, D("0.10"), False, dt.date(2020, 1, 2), "en", 210),
        ("s1003", "Song Three", "al4002", 100, D("0.10"), False, dt.date(2021, 1, 1), "en", 220),
        ("s1004", "Song Four", "al4002", 200, D("0.10"), False, dt.date(2021, 1, 2), "en", 230),
    ],
    "sings": [("ar2001", "s1001"), ("ar2001", "s1002"), ("ar2002", "s1003"), ("ar2002", "s1004")],
    "collaborates": [("ar2001", "ar2002", "s1002")],
    "song_logs": [
        (song, plays, m, ts(m.year, m.month, 15))
        for song, by_month in {
            "s1001": (10, 20, 30),
            "s1002": (100, 200, 300),
            "s1003": (1000, 2000, 3000),
            "s1004": (10000, 20000, 30000),
        }.items()
        for m, plays in zip((JAN, FEB, MAR), by_month)
    ],
    "podcast_episodes": [
        ("pe7001", "Episode One", "p5001", 100, None, 1800, dt.date(2023, 1, 5)),
        ("pe7002", "Episode Two", "p5001", 200, None, 1900, dt.date(2023, 2, 5)),
    ],
    "runs": [("ph6001", "p5001")],
}

_LEDGER = [
    ("service_revenue", None, (D("1111.00"), D("2222.00"), D("3333.00"), D("123000.00"))),
    ("pays", "ph6001", (D("20.00"), D("30.00"), D("40.00"))),
    ("pays", "rl3001", (D("3.30"), D("6.60"), D("9.90"))),
    ("pays", "rl3002", (D("330.00"), D("660.00"), D("990.00"))),
    ("pays_artists", "ar2001", (D("4.20"), D("8.40"), D("12.60"))),
    ("pays_artists", "ar2002", (D("703.50"), D("1547.00"), D("2320.50"))),
]


def ledger_rows():
    rows = []
    entry = 1
    for ledger, party, amounts in _LEDGER:
        for m, amount in zip((JAN, FEB, MAR, APR), amounts):
            rows.append((entry, ledger, party, m, amount, f"seed-{m:%Y-%m}", ts(m.year, m.month, 28)))
            entry += 1
    return rows


ROWS["ledger_entries"] = ledger_rows()


def frames(spark, **overrides):
    """The seed tables as DataFrames; ``overrides`` replaces rows of named tables."""
    rows = dict(ROWS, **overrides)
    return {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS}


def write_seed(spark, root: str, **overrides) -> str:
    for name, df in frames(spark, **overrides).items():
        write_table(df.coalesce(1), root, name)
    return root
