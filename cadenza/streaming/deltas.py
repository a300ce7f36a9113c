"""Exactly-once changes from a stream of rows that may be delivered more than once.

Each micro-batch of new files goes through ``foreachBatch``:

1. The batch is de-duplicated on its key. This is a grouped aggregate with a
   map-side partial step, so even a row delivered millions of times reaches
   the shuffle at most once per input partition.
2. Keys already ingested by earlier batches are removed. The *seen* table
   is probed with the batch's keys (a semi join whose batch side can be
   broadcast, so seen rows are filtered where they are read, never
   shuffled), and the batch is anti-joined with the hits. Keys compare
   null-safely, as in step 1. Seen rows carry the UTC day of their own
   timestamp (arrival or posting time) and are stored month first, as
   ``seen/_day_month=M/batch_id=N``, sorted by the day within files. An
   exact copy carries the same timestamp as its original, so the join lists
   and reads only the month folders of the days present in the batch, and
   within them only the row groups whose day range covers those days (the
   day filter is pushed to the scan). The cost of a batch therefore follows
   the months it touches, not the number of batches before it.
3. The new rows are written to ``seen/_day_month=M/batch_id=N`` and the
   caller merges them into its totals (``cadenza.streaming.totals``) or writes
   them to ``batch_id=N`` folders of its own.

Every output of batch N is written with (dynamic partition) overwrite to
places that only batch N writes, and step 2 ignores batch N's own seen rows, so a replayed batch (after a failure, Spark re-runs the last
uncommitted batch with the same id and files) recomputes and replaces
exactly its own output.
The stream's checkpoint records which files were committed, so a restart
resumes after the last committed batch. Results do not depend on arrival
order or batch boundaries, and no unbounded state is held in memory: the
seen table is the de-duplicated copy of the input, on storage.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.tables import path_exists

DAY = "_day"
DAY_MONTH = "_day_month"
#: Input that a micro-batch reads at most, unless a number of files is given.
BATCH_BYTES = 64 << 30


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def arrival_day(ts: str) -> F.Column:
    """The day a row is filed under in the seen table: its UTC day, or the epoch day without a timestamp.

    The day only narrows what is read; keys are always compared in full, so
    rows without a timestamp sharing the epoch day with real ones is harmless.
    """
    return F.coalesce(utc_day(ts), F.lit(dt.date(1970, 1, 1)))


def _null_safe_match(columns: Sequence[str], prefix: str) -> F.Column:
    """Every column equal to its prefixed twin, with null equal to null (as in de-duplication)."""
    return reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in columns])


def write_batch_delta(
    delta: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ("month",), cluster: bool = True
) -> None:
    """Write one micro-batch's output, replacing any earlier attempt of the same batch.

    With ``cluster`` (for aggregated deltas) rows are first rebalanced by
    the partition columns, so a batch writes about one file per partition
    value rather than one per task and value; a value with more rows than
    one task should write is split by adaptive execution.
    """
    if partition_by and cluster:
        delta = delta.hint("rebalance", *partition_by)
    writer = delta.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(root, batch_id))


def read_deltas(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed deltas; ``batch_id`` and ``month`` come from the folder names."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    return spark.read.schema(full).option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*")


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a table stored as one file or as a folder.

    A file stream source watches a folder; a table kept as a single file is
    watched through its parent folder, filtered to that file's name.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return str(hadoop_path.getParent().toString()), hadoop_path.getName()
    return path, None


def file_stream(spark: SparkSession, source_path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream, in batches of at most BATCH_BYTES or ``files_per_batch`` files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    folder, pattern = stream_location(spark, source_path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def unseen_rows(spark: SparkSession, rows: DataFrame, key: Sequence[str], seen_root: str, batch_id: int) -> DataFrame:
    """Rows (distinct on ``key``, with ``_day``) whose key no earlier batch has ingested."""
    key = list(key)
    if not path_exists(spark, seen_root):
        return rows
    days = [r[0] for r in rows.select(DAY).distinct().collect()]
    if not days:
        return rows
    fields = [f for f in rows.schema.fields if f.name in key]
    seen_schema = T.StructType(
        fields
        + [
            T.StructField(DAY, T.DateType(), True),
            T.StructField("batch_id", T.LongType(), True),
            T.StructField(DAY_MONTH, T.DateType(), True),
        ]
    )
    months = sorted({d.replace(day=1) for d in days})
    candidates = [f"{seen_root.rstrip('/')}/{DAY_MONTH}={m.isoformat()}" for m in months]
    month_folders = [folder for folder in candidates if path_exists(spark, folder)]
    if not month_folders:
        return rows
    seen = (
        spark.read.schema(seen_schema)
        .option("basePath", seen_root)
        .parquet(*month_folders)
        .where(F.col(DAY).isin(days) & (F.col("batch_id") < batch_id))
        .select(*key, DAY)
    )
    # Probe the seen rows with the batch's keys rather than anti-joining the
    # batch against them: the batch is the side that can be broadcast, so the
    # seen months are filtered where they are read instead of being shuffled.
    # Only the (at most batch-sized) hits then meet the batch.
    columns = [*key, DAY]
    probe = rows.select(*[F.col(c).alias(f"_probe_{c}") for c in columns])
    hits = seen.join(probe, _null_safe_match(columns, "_probe_"), "left_semi")
    found = hits.select(*[F.col(c).alias(f"_seen_{c}") for c in columns])
    return rows.join(found, _null_safe_match(columns, "_seen_"), "left_anti")


def write_seen_rows(new: DataFrame, key: Sequence[str], seen_root: str, batch_id: int) -> None:
    """Record a batch's new keys under ``seen/_day_month=M/batch_id=N``, replacing an earlier attempt.

    Dynamic partition overwrite replaces only this batch's folders; the
    rows are sorted by day so the day filter of later batches skips row
    groups.
    """
    seen_rows = new.select(
        *key, DAY, F.trunc(DAY, "month").alias(DAY_MONTH), F.lit(batch_id).cast("long").alias("batch_id")
    ).sortWithinPartitions(DAY)
    (
        seen_rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_MONTH, "batch_id")
        .parquet(seen_root)
    )


def run_incremental_stream(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    key: Sequence[str],
    day_of: str,
    out_root: str,
    on_new_rows: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
) -> None:
    """Read Parquet files as a stream and hand each batch's never-seen rows to ``on_new_rows``.

    ``prepare`` gets each batch first and returns the rows to go on with.

    Runs until everything available has been processed (``availableNow``),
    then stops; run it again later to pick up new files from where it left
    off. The seen table and the checkpoint live under ``out_root``.
    """
    root = out_root.rstrip("/")
    seen_root, checkpoint = f"{root}/seen", f"{root}/_checkpoint"
    rows = file_stream(spark, source_path, schema, files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch, batch_id) if prepare else batch
        rows = batch.dropDuplicates(list(key)).withColumn(DAY, arrival_day(day_of)).persist()
        new = unseen_rows(spark, rows, key, seen_root, batch_id).persist()
        try:
            write_seen_rows(new, key, seen_root, batch_id)
            on_new_rows(new.drop(DAY), batch_id)
        finally:
            new.unpersist()
            rows.unpersist()

    query = (
        rows.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream from {source_path} failed: {query.exception()}")
