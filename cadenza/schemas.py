"""Declared schemas, keys and references of the streaming service's tables.

Every table is read with an explicit schema (never inferred). Beside each
schema sit the facts the integrity checks and bulk changes need: the primary
key, the columns allowed to be null, string length limits and the foreign key
edges between tables. Parquet enforces none of these, so they are data here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RATE = T.DecimalType(9, 2)
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S = T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("user_id", S), ("first_name", S), ("last_name", S), ("is_active", T.BooleanType()),
        ("monthly_fee", T.ShortType()), ("email", S), ("registration_date", T.DateType()),
        ("service", S),
    ),
    "record_labels": _schema(("earner_id", S), ("name", S), ("service", S)),
    "podcast_hosts": _schema(
        ("earner_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
        ("city", S), ("flat_fee", RATE), ("ad_bonus", RATE),
    ),
    "artists": _schema(
        ("artist_id", S), ("label_id", S), ("name", S), ("is_active", T.BooleanType()),
        ("monthly_listeners", T.LongType()), ("primary_genre", S), ("artist_type", S),
        ("country", S),
    ),
    "albums": _schema(
        ("album_id", S), ("name", S), ("edition", S), ("track_count", T.IntegerType()),
        ("release_year", T.IntegerType()),
    ),
    "songs": _schema(
        ("song_id", S), ("title", S), ("album_id", S), ("current_plays", T.LongType()),
        ("royalty_rate", RATE), ("is_royalty_paid", T.BooleanType()),
        ("release_date", T.DateType()), ("language", S), ("duration_s", T.IntegerType()),
    ),
    "sings": _schema(("artist_id", S), ("song_id", S)),
    "collaborates": _schema(("main_artist_id", S), ("guest_artist_id", S), ("song_id", S)),
    "song_logs": _schema(
        ("song_id", S), ("play_count", T.LongType()), ("month", T.DateType()),
        ("logged_at", T.TimestampType()),
    ),
    "podcast_episodes": _schema(
        ("episode_id", S), ("title", S), ("podcast_id", S), ("listen_count", T.LongType()),
        ("ad_count", T.IntegerType()), ("duration_s", T.IntegerType()),
        ("release_date", T.DateType()),
    ),
    "runs": _schema(("host_id", S), ("podcast_id", S)),
    "ledger_entries": _schema(
        ("entry_id", T.LongType()), ("ledger", S), ("party_id", S), ("month", T.DateType()),
        ("amount", MONEY), ("run_id", S), ("posted_at", T.TimestampType()),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Records and feeds beside the catalogue: read by single jobs, not loaded, checked or changed in bulk.
RECORD_SCHEMAS: dict[str, T.StructType] = {
    "services": _schema(("service", S), ("balance", MONEY)),
    "paid_episodes": _schema(("episode_id", S), ("month", T.DateType()), ("run_id", S)),
    "play_deliveries": _schema(
        ("song_id", S), ("play_count", T.LongType()), ("month", T.DateType()),
        ("logged_at", T.TimestampType()), ("delivered_at", T.TimestampType()),
    ),
}

# Primary keys, in the order their parts are reported.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("user_id",),
    "record_labels": ("earner_id",),
    "podcast_hosts": ("earner_id",),
    "artists": ("artist_id",),
    "albums": ("album_id",),
    "songs": ("song_id",),
    "sings": ("artist_id", "song_id"),
    "collaborates": ("main_artist_id", "guest_artist_id", "song_id"),
    "podcast_episodes": ("episode_id",),
    "runs": ("host_id", "podcast_id"),
    "ledger_entries": ("entry_id",),
}

# Columns that may hold null; every other column is declared NOT NULL.
NULLABLE: dict[str, frozenset[str]] = {
    "users": frozenset({"service"}),
    "record_labels": frozenset({"service"}),
    "podcast_hosts": frozenset({"phone", "city"}),
    "artists": frozenset({"primary_genre", "artist_type", "country"}),
    "albums": frozenset({"edition"}),
    "songs": frozenset({"language", "duration_s"}),
    "podcast_episodes": frozenset({"listen_count", "ad_count", "duration_s", "release_date"}),
    "ledger_entries": frozenset({"party_id"}),
}

DEFAULT_MAX_LENGTH = 255

# String columns declared shorter than the default.
MAX_LENGTH: dict[tuple[str, str], int] = {
    ("podcast_hosts", "phone"): 10,
    ("podcast_hosts", "city"): 50,
}

# Tables whose history is written partitioned by month.
MONTH_PARTITIONED = frozenset({"song_logs", "ledger_entries"})


@dataclass(frozen=True)
class ForeignKey:
    """A reference from `table.column` to `parent.parent_column`.

    `where` optionally restricts the child rows the edge applies to, as a SQL
    predicate over the child table (ledger parties depend on the ledger).
    """

    table: str
    column: str
    parent: str
    parent_column: str
    where: str | None = None


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("artists", "label_id", "record_labels", "earner_id"),
    ForeignKey("songs", "album_id", "albums", "album_id"),
    ForeignKey("sings", "artist_id", "artists", "artist_id"),
    ForeignKey("sings", "song_id", "songs", "song_id"),
    ForeignKey("collaborates", "main_artist_id", "artists", "artist_id"),
    ForeignKey("collaborates", "guest_artist_id", "artists", "artist_id"),
    ForeignKey("collaborates", "song_id", "songs", "song_id"),
    ForeignKey("runs", "host_id", "podcast_hosts", "earner_id"),
    ForeignKey("ledger_entries", "party_id", "record_labels", "earner_id", "ledger = 'pays'"),
    ForeignKey("ledger_entries", "party_id", "podcast_hosts", "earner_id", "ledger = 'pays'"),
    ForeignKey("ledger_entries", "party_id", "artists", "artist_id", "ledger = 'pays_artists'"),
)


def string_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]


def max_length(table: str, column: str) -> int:
    return MAX_LENGTH.get((table, column), DEFAULT_MAX_LENGTH)
