"""Jobs that change or rebuild tables and write the result.

Parquet tables cannot be edited in place and a path cannot be overwritten
while it is being read, so every job writes its tables under an output
root (by default a fresh folder under the session's shared checkpoint
folder) and returns what it wrote, read back from there.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.months import month_lit
from cadenza.operators import changes, integrity
from cadenza.operators.reports import song_plays_in_month
from cadenza.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TABLES
from cadenza.session import new_work_dir
from cadenza.sources.tables import Tables, read_raw_table, read_table, write_table

PAST_MONTH = "2024-12-01"


def _output_root(spark: SparkSession, out_root: str | None, purpose: str) -> str:
    return out_root or new_work_dir(spark, purpose)


def _layout(df: DataFrame, name: str) -> DataFrame:
    """Cluster distinct rows so each write task covers a narrow key range.

    Month-partitioned history is range-partitioned by month and key (and
    arrival time for play logs, so a hot song's month still splits over
    several tasks); each task then writes one or two month folders of
    sorted files. This runs after de-duplication, whose map-side partial
    aggregate has already collapsed repeated copies of a row, so no group
    of copies can crowd one range.
    """
    if name == "song_logs":
        return df.repartitionByRange("month", "song_id", "logged_at").sortWithinPartitions("month", "song_id")
    if name == "ledger_entries":
        return df.repartitionByRange("month", "entry_id").sortWithinPartitions("month", "entry_id")
    if name in PRIMARY_KEYS:
        return df.sortWithinPartitions(*PRIMARY_KEYS[name])
    return df


def load_table(
    spark: SparkSession, name: str, source_root: str, dest_root: str, raw_schema: T.StructType | str | None = None
) -> tuple[str, int, int]:
    """Load one raw table into its declared schema, drop exact repeats and write it, replacing any copy.

    The files are read with ``raw_schema``, or with the table's declared
    schema. Text months, clock-time durations and other raw forms are converted on
    the way in (``cadenza.functions.conform``). Returns (name, rows read,
    rows written); both counts are observed during the write itself, so the
    table is scanned once.
    """
    read_obs = Observation(f"read_{name}")
    written_obs = Observation(f"written_{name}")
    raw = read_raw_table(spark, source_root, name, raw_schema).observe(read_obs, F.count(F.lit(1)).alias("rows"))
    # Counted after the layout exchange, so the range sampling pass does not count twice.
    clean = _layout(raw.distinct(), name).observe(written_obs, F.count(F.lit(1)).alias("rows"))
    write_table(clean, dest_root, name)
    return name, int(read_obs.get["rows"]), int(written_obs.get["rows"])


def load_catalogue(
    spark: SparkSession,
    source_root: str,
    dest_root: str | None = None,
    parallel_jobs: int = 4,
    raw_schemas: Mapping[str, T.StructType | str] | None = None,
) -> DataFrame:
    """Load the twelve raw tables, drop exact repeats, write the clean tables and their check reports.

    Every table is read with its declared schema, or with the one that
    ``raw_schemas`` gives for an export in other forms; rows repeated identically
    are written once; nothing else is removed (orphans, nulls in optional
    columns and over-long values are kept and reported). ``song_logs`` and
    ``ledger_entries`` are written partitioned by month. Each table is
    written with overwrite, so a rerun replaces the previous copy. Row
    counts are observed during the write itself, one pass per table.

    The key, reference and column-rule reports of the clean tables are
    written to ``{dest}/checks_*.parquet``. Returns table_name, rows_read,
    rows_written.
    """
    dest = _output_root(spark, dest_root, "catalogue")
    if dest.rstrip("/") == source_root.rstrip("/"):
        raise ValueError("the clean catalogue must be written to a different root than its source")

    def load(name: str) -> tuple[str, int, int]:
        return load_table(spark, name, source_root, dest, (raw_schemas or {}).get(name))

    # Tables are independent jobs; submitting them together lets small tables
    # fill cores the large ones leave idle.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        counts = list(pool.map(load, TABLES))
    tables = Tables(spark, dest)
    reports = {
        "checks_primary_keys": integrity.primary_key_violations(tables),
        "checks_foreign_keys": integrity.foreign_key_orphans(tables),
        "checks_column_rules": integrity.column_rule_violations(tables),
    }
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(lambda item: item[1].write.mode("overwrite").parquet(f"{dest}/{item[0]}.parquet"), reports.items()))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("rows_read", T.LongType(), False),
            T.StructField("rows_written", T.LongType(), False),
        ]
    )
    return spark.createDataFrame(counts, schema)


def sync_songs(spark: SparkSession, root: str, stored: DataFrame, delivery: DataFrame, out_root: str | None = None) -> DataFrame:
    """Bring the stored songs in line with a full delivery, and report what happens to each song.

    A new song is rejected if its album is unknown, and a song missing from
    the delivery is kept if artist or guest credits name it (blocked). Writes
    the new songs table, and ``refused_songs`` with the reasons. Returns
    song_id, change and changed_columns; ``root`` has the other tables.
    """
    dest = _output_root(spark, out_root, "song-sync")
    t = Tables(spark, root)
    compared = changes.compare_tables(stored, delivery, "song_id")
    gone = compared.where("change = 'deleted'").select("song_id")
    credits = t["sings"].select("song_id").unionByName(t["collaborates"].select("song_id"))
    credited = credits.join(gone, "song_id", "left_semi").distinct().withColumn("credited", F.lit(True))
    albums = t["albums"].select("album_id").distinct().withColumn("known", F.lit(True))
    found = compared.withColumn("album_id", F.when(F.col("change") == "inserted", F.col("new.album_id"))).join(albums, "album_id", "left").join(credited, "song_id", "left")
    reason = F.when((F.col("change") == "inserted") & F.col("known").isNull(), "unknown album").when(F.col("credited"), "has credits")
    change = F.when(reason == "unknown album", "rejected").when(reason == "has credits", "blocked").otherwise(F.col("change"))
    path = f"{dest}/song_changes.parquet"
    decided = found.select("song_id", change.alias("change"), "changed_columns", reason.alias("reason"), "old", "new")
    decided.write.mode("overwrite").parquet(path)
    decided = spark.read.schema(decided.schema).parquet(path)

    kept = F.when(F.col("change") == "blocked", F.col("old")).otherwise(F.col("new"))
    write_table(decided.where("change not in ('rejected', 'deleted')").select(kept.alias("song")).select("song.*"), dest, "songs")
    refused = decided.where("reason is not null").select("song_id", "change", "reason")
    refused.write.mode("overwrite").parquet(f"{dest}/refused_songs.parquet")
    return decided.select("song_id", "change", "changed_columns")


def set_song_plays_from_logs(spark: SparkSession, root: str, out_root: str | None = None, month: str = PAST_MONTH) -> DataFrame:
    """Set every song's play counter to its logged plays of ``month`` (0 when none) and write the songs table.

    This is how a past month is closed from history: the counters are
    rebuilt from the logs, then the usual close runs on them.
    """
    t = Tables(spark, root)
    songs = t["songs"]
    plays = song_plays_in_month(t["song_logs"], month)
    counters = plays.select("song_id", F.col("plays").alias("current_plays"))
    updated = changes.update_rows(songs, counters, ["song_id"], default={"current_plays": 0})
    dest = _output_root(spark, out_root, "songs-from-logs")
    write_table(updated, dest, "songs")
    return read_table(spark, dest, "songs")


def increment_song_counters(spark: SparkSession, root: str, out_root: str | None = None, month: str = PAST_MONTH) -> DataFrame:
    """Add the distinct play reports of ``month`` to each song's counter and write the songs table.

    Returns song_id and the new current_plays.
    """
    t = Tables(spark, root)
    deltas = (
        t["song_logs"].where(F.col("month") == month_lit(month))
        .select("song_id", "play_count", "month", "logged_at")
        .distinct()
        .select("song_id", F.col("play_count").alias("delta"))
    )
    updated = changes.increment_counters(t["songs"], deltas, ["song_id"], "current_plays")
    dest = _output_root(spark, out_root, "songs-incremented")
    write_table(updated, dest, "songs")
    return read_table(spark, dest, "songs").select("song_id", "current_plays")


def delete_songs(spark: SparkSession, root: str, out_root: str | None = None, released_before: str = "1970-01-01") -> DataFrame:
    """Delete songs released before a date, refusing those still credited to an artist or guest.

    Writes the songs table without the deleted songs and the statuses;
    play logs are never touched (they have no reference to songs).
    Returns song_id, status (``blocked`` or ``deleted``).
    """
    t = Tables(spark, root)
    keys = t["songs"].where(F.col("release_date") < F.lit(released_before).cast("date")).select("song_id")
    kept, statuses = changes.delete_rows(
        t["songs"], keys, ["song_id"], [(t["sings"], ["song_id"]), (t["collaborates"], ["song_id"])]
    )
    dest = _output_root(spark, out_root, "songs-deleted")
    write_table(kept, dest, "songs")
    statuses.write.mode("overwrite").parquet(f"{dest}/song_deletions.parquet")
    return spark.read.schema("song_id string, status string").parquet(f"{dest}/song_deletions.parquet")


def append_songs(spark: SparkSession, root: str, batch: DataFrame, out_root: str | None = None) -> DataFrame:
    """Append a batch of songs, rejecting key clashes and songs whose album does not exist.

    Writes the new songs table and the rejected rows with their reason.
    Returns song_id, album_id, status for every batch row.
    """
    t = Tables(spark, root)
    new_table, statuses = changes.append_rows(
        t["songs"], batch.select(*SCHEMAS["songs"].fieldNames()), ["song_id"], [("album_id", t["albums"], "album_id")]
    )
    dest = _output_root(spark, out_root, "songs-appended")
    statuses.write.mode("overwrite").parquet(f"{dest}/song_appends.parquet")
    write_table(new_table, dest, "songs")
    written = spark.read.parquet(f"{dest}/song_appends.parquet")
    written.where(F.col("status") != "appended").write.mode("overwrite").parquet(f"{dest}/song_rejects.parquet")
    return written.select("song_id", "album_id", "status")


def update_table(spark: SparkSession, root: str, name: str, updates: DataFrame, out_root: str | None = None) -> DataFrame:
    """Set columns of existing rows of a table from a DataFrame of changes.

    ``updates`` holds the table's key columns and the columns to set, such
    as a song's play counter, an artist's monthly listeners or a host's
    city. A matched row takes the change's value, null included; other rows,
    and changes matching no row, leave the table as it was. A key may be
    repeated only by identical changes; conflicting changes are refused with
    ``ValueError`` before anything is written, since any pick between them
    would be arbitrary. Keys change through the re-key jobs, and references
    are not checked here (run the reference check after). Writes and
    returns the table.
    """
    key = list(PRIMARY_KEYS[name])
    declared = SCHEMAS[name].fieldNames()
    unknown = [c for c in updates.columns if c not in declared]
    if unknown or not set(key) <= set(updates.columns):
        raise ValueError(f"{name}: updates need the key {key} and declared columns only; unknown: {unknown}")
    setting = [c for c in updates.columns if c not in key]
    updates = updates.select(*key, *[F.col(c).cast(SCHEMAS[name][c].dataType) for c in setting]).distinct()
    conflicts = updates.groupBy(*key).count().where(F.col("count") > 1).limit(20).collect()
    if conflicts:
        raise ValueError(f"{name}: conflicting updates for keys {[tuple(r)[:-1] for r in conflicts]}")
    t = Tables(spark, root)
    dest = _output_root(spark, out_root, f"{name}-updated")
    write_table(changes.update_rows(t[name], updates, key), dest, name)
    return read_table(spark, dest, name)


def increment_table(
    spark: SparkSession, root: str, name: str, column: str, deltas: DataFrame, out_root: str | None = None
) -> DataFrame:
    """Add to a counter column (such as episode listens) from rows of key and ``delta``.

    Deltas of the same key add up; rows without deltas keep their value and
    a null counter stays null. Writes the table; returns its key columns and
    the new counter.
    """
    key = list(PRIMARY_KEYS[name])
    if not isinstance(SCHEMAS[name][column].dataType, T.IntegralType) or column in key:
        raise ValueError(f"{name}.{column} is not a counter")
    t = Tables(spark, root)
    dest = _output_root(spark, out_root, f"{name}-incremented")
    write_table(changes.increment_counters(t[name], deltas.select(*key, "delta"), key, column), dest, name)
    return read_table(spark, dest, name).select(*key, column)


def append_to_table(spark: SparkSession, root: str, name: str, batch: DataFrame, out_root: str | None = None) -> DataFrame:
    """Append a batch to a catalogue table, rejecting key clashes and references to missing rows.

    The key and the references checked come from the declared schema: an
    artist needs its label, a song its album, a credit its artist and song,
    a run its host. A batch row gets ``duplicate_key`` when its key is in
    the table, else ``orphan_<column>`` for the first reference with no row,
    else ``appended``; rows repeating a key within the batch are not
    compared with each other (the key check reports them). Ledgers are not
    appended to here: they grow through closes. Writes the new table and
    ``{name}_appends.parquet``. Returns the key columns and status.
    """
    if any(fk.table == name and fk.where is not None for fk in FOREIGN_KEYS):
        raise ValueError(f"{name} grows through closes, not appends")
    t = Tables(spark, root)
    key = list(PRIMARY_KEYS[name])
    parents = [(fk.column, t[fk.parent], fk.parent_column) for fk in FOREIGN_KEYS if fk.table == name]
    new_table, statuses = changes.append_rows(t[name], batch.select(*SCHEMAS[name].fieldNames()), key, parents)
    dest = _output_root(spark, out_root, f"{name}-appended")
    statuses.write.mode("overwrite").parquet(f"{dest}/{name}_appends.parquet")
    write_table(new_table, dest, name)
    return spark.read.parquet(f"{dest}/{name}_appends.parquet").select(*key, "status")


def delete_from_table(spark: SparkSession, root: str, name: str, keys: DataFrame, out_root: str | None = None) -> DataFrame:
    """Delete rows of a table by key, refusing those another table still refers to.

    The references come from the declared schema: a label is kept while an
    artist or a ``pays`` entry names it, an artist while it has credits or
    ``pays_artists`` entries, a host while it runs a podcast or has ``pays``
    entries, a song while it is credited; episodes and credits are never
    referred to. Writes the table without the deleted rows and
    ``{name}_deletions.parquet``. Returns the key columns and status
    (``blocked`` or ``deleted``), one row per requested key.
    """
    t = Tables(spark, root)
    key = list(PRIMARY_KEYS[name])
    children = [
        (t[fk.table] if fk.where is None else t[fk.table].where(F.expr(fk.where)), [fk.column])
        for fk in FOREIGN_KEYS
        if fk.parent == name
    ]
    kept, statuses = changes.delete_rows(t[name], keys.select(*key), key, children)
    dest = _output_root(spark, out_root, f"{name}-deleted")
    write_table(kept, dest, name)
    statuses.write.mode("overwrite").parquet(f"{dest}/{name}_deletions.parquet")
    return spark.read.parquet(f"{dest}/{name}_deletions.parquet").select(*key, "status")


def _check_mapping(mapping: DataFrame, what: str) -> None:
    """Refuse a mapping that sends one old ID to more than one new ID (it would copy rows)."""
    split = mapping.select("old", "new").distinct().groupBy("old").count().where(F.col("count") > 1)
    found = [r["old"] for r in split.limit(20).collect()]
    if found:
        raise ValueError(f"{what}: IDs mapped to more than one new ID: {found}")


def _check_no_key_clash(table: DataFrame, key: str, mapping: DataFrame, what: str) -> None:
    """Refuse new IDs that another row keeps, or that two old IDs share (both would break the key)."""
    moves = mapping.select("old", "new").distinct().where(F.col("new") != F.col("old"))
    kept = table.select(F.col(key).alias("new")).distinct().join(moves.select(F.col("old").alias("new")), "new", "left_anti")
    taken = moves.select("new").join(kept, "new", "left_semi")
    shared = moves.groupBy("new").count().where(F.col("count") > 1).select("new")
    found = [r["new"] for r in taken.unionByName(shared).distinct().limit(20).collect()]
    if found:
        raise ValueError(f"{what}: new IDs already taken or given twice: {found}")


def rekey_table(spark: SparkSession, root: str, name: str, mapping: DataFrame, out_root: str | None = None) -> DataFrame:
    """Rename key values of a table (``old, new``) and carry the change to every table that refers to them.

    Like ON UPDATE CASCADE on every declared reference: renaming an artist
    reaches its credits (as main artist and as guest) and its
    ``pays_artists`` entries; a label reaches its artists and ``pays``
    entries; a host its runs and ``pays`` entries; a song its credits; an
    album its songs. Play logs carry no reference and are not touched.
    Unmapped values, orphans included, stay. A mapping that gives one ID two
    new IDs, or a new ID that is already taken, is refused before anything
    is written. Writes every renamed table, each in one job. Returns
    table_name, column_name, rows_changed.
    """
    key = PRIMARY_KEYS[name]
    if len(key) != 1:
        raise ValueError(f"{name} has a composite key; re-key the tables it refers to instead")
    t = Tables(spark, root)
    _check_mapping(mapping, name)
    _check_no_key_clash(t[name], key[0], mapping, name)
    targets: dict[str, list[tuple[str, F.Column | None]]] = {name: [(key[0], None)]}
    for fk in FOREIGN_KEYS:
        if fk.parent == name:
            targets.setdefault(fk.table, []).append((fk.column, F.expr(fk.where) if fk.where else None))
    dest = _output_root(spark, out_root, f"{name}-rekeyed")
    counts = []
    for table_name, columns in targets.items():
        renamed, flags = t[table_name], []
        for column, where in columns:
            renamed, _ = changes.rekey(renamed, column, mapping, where)
            renamed = renamed.withColumnRenamed("_renamed", f"_renamed_{column}")
            flags.append(column)
        obs = Observation(f"rekey_{table_name}")
        observed = renamed.observe(obs, *[F.count_if(F.col(f"_renamed_{c}")).alias(c) for c in flags])
        write_table(observed.drop(*[f"_renamed_{c}" for c in flags]), dest, table_name)
        counts.extend((table_name, c, int(obs.get[c] or 0)) for c in flags)
    return spark.createDataFrame(counts, "table_name string, column_name string, rows_changed bigint")


def rekey_labels(spark: SparkSession, root: str, mapping: DataFrame, out_root: str | None = None) -> DataFrame:
    """Rename record label IDs (``old, new``) and carry the change to artists and ``pays`` ledger entries.

    The label table, the artists' label_id and the party of ``pays`` entries
    follow; ``pays_artists`` and play logs do not (see ``rekey_table``).
    Writes the three renamed tables. Returns table_name, column_name,
    rows_changed.
    """
    return rekey_table(spark, root, "record_labels", mapping, out_root)


LOAD_CATALOGUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS rows_read, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_written"
    for name in TABLES
)

_DECEMBER_PLAYS_SQL = """
SELECT song_id, SUM(play_count) AS plays
FROM (SELECT DISTINCT song_id, play_count, month, logged_at FROM song_logs WHERE month = DATE '2024-12-01')
GROUP BY song_id
"""

SET_SONG_PLAYS_FROM_LOGS_SQL = f"""
SELECT s.song_id, s.title, s.album_id, CAST(COALESCE(p.plays, 0) AS BIGINT) AS current_plays, s.royalty_rate,
       s.is_royalty_paid, s.release_date, s.language, s.duration_s
FROM songs s LEFT JOIN ({_DECEMBER_PLAYS_SQL}) p ON p.song_id = s.song_id
"""

INCREMENT_SONG_COUNTERS_SQL = f"""
SELECT s.song_id, CAST(s.current_plays + COALESCE(p.plays, 0) AS BIGINT) AS current_plays
FROM songs s LEFT JOIN ({_DECEMBER_PLAYS_SQL}) p ON p.song_id = s.song_id
"""

DELETE_SONGS_SQL = """
SELECT song_id,
       CASE WHEN song_id IN (SELECT song_id FROM sings) OR song_id IN (SELECT song_id FROM collaborates)
            THEN 'blocked' ELSE 'deleted' END AS status
FROM (SELECT DISTINCT song_id FROM songs WHERE release_date < DATE '1970-01-01')
"""


def rekey_podcasts(spark: SparkSession, root: str, mapping: DataFrame, out_root: str | None = None) -> DataFrame:
    """Rename podcast IDs (``old, new``) in ``runs``, refusing podcasts that still have episodes.

    Episodes refer to their podcast without a cascade, so a podcast with
    episodes cannot change its ID; runs follow the rename of every other
    podcast. Writes the renamed runs table and the statuses. Returns old,
    new, status (``renamed`` or ``refused_has_episodes``).
    """
    _check_mapping(mapping, "podcasts")
    t = Tables(spark, root)
    pairs = mapping.select("old", "new").distinct()
    with_episodes = t["podcast_episodes"].select(F.col("podcast_id").alias("old")).distinct().withColumn("_has", F.lit(True))
    statuses = pairs.join(with_episodes, "old", "left").select(
        "old", "new", F.when(F.col("_has"), "refused_has_episodes").otherwise("renamed").alias("status")
    )
    allowed = statuses.where(F.col("status") == "renamed").select("old", "new")
    runs, _ = changes.rekey(t["runs"], "podcast_id", allowed)
    dest = _output_root(spark, out_root, "podcasts-rekeyed")
    write_table(runs.drop("_renamed"), dest, "runs")
    statuses.write.mode("overwrite").parquet(f"{dest}/podcast_renames.parquet")
    return spark.read.schema("old string, new string, status string").parquet(f"{dest}/podcast_renames.parquet")
