"""Totals tables stored by month, which batches of changes are merged into.

Each month is kept in one of two slots (``month=M/slot=0`` or ``1``). A batch
reads the current slot of the months it changes, adds its changes and writes
the result to the other slot, with its own number in every row. The slot with
the higher number is the current one. So a batch rewrites only the months it
touches, a month never takes more than two copies, and a batch that is run
again starts from the same rows as before and replaces its own result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.changes import upsert_add
from cadenza.sources.tables import path_exists

MONTH, SLOT, BATCH = "month", "_slot", "_batch"


def _among(months: Collection[dt.date | None]) -> Column:
    """Rows of these months; null is a month too."""
    known = F.col(MONTH).isin([m for m in months if m is not None])
    return known | F.col(MONTH).isNull() if None in months else F.coalesce(known, F.lit(False))


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    fields = [f for f in schema.fields if f.name != MONTH]
    folders = [T.StructField(BATCH, T.LongType()), T.StructField(MONTH, T.DateType()), T.StructField(SLOT, T.IntegerType())]
    return spark.read.schema(T.StructType([*fields, *folders])).parquet(path)


def _current_slots(stored: DataFrame, before: int | None) -> dict[dt.date | None, int]:
    """Each month's current slot, as it was before a batch; reads no column but the batch numbers."""
    if before is not None:
        stored = stored.where(F.col(BATCH) < before)
    newest = stored.groupBy(MONTH).agg(F.max(F.struct(BATCH, SLOT)).alias("newest"))
    return {r[0]: r[1][SLOT] for r in newest.collect()}


def _in_slots(stored: DataFrame, slots: dict[dt.date | None, int]) -> DataFrame:
    """Rows of the given slots; the others are not read."""
    chosen = F.lit(False)
    for slot in (0, 1):
        months = [m for m, s in slots.items() if s == slot]
        if months:
            chosen = chosen | (F.col(SLOT) == slot) & _among(months)
    return stored.where(chosen)


def month_totals(spark: SparkSession, path: str, schema: T.StructType, months: Collection[dt.date] | None = None) -> DataFrame:
    """The current totals of all or some months."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = _stored(spark, path, schema)
    stored = stored if months is None else stored.where(_among(months))
    return _in_slots(stored, _current_slots(stored, None)).select(*schema.fieldNames())


def merge_totals(
    delta: DataFrame, path: str, batch_id: int, key: Sequence[str], sums: Sequence[str], latest: Sequence[str] = ()
) -> None:
    """Add one batch's changes (one row per key, which includes ``month``) to the totals under ``path``."""
    spark = delta.sparkSession
    months = [r[0] for r in delta.select(MONTH).distinct().collect()]
    if not months:
        return
    slots: dict[dt.date | None, int] = {}
    merged = delta
    if path_exists(spark, path):
        stored = _stored(spark, path, delta.schema).where(_among(months))
        slots = _current_slots(stored, batch_id)
        merged = upsert_add(_in_slots(stored, slots), delta, key, sums, latest)
    taken = [m for m in months if slots.get(m) == 0]
    slot = F.when(_among(taken), 1).otherwise(0) if taken else F.lit(0)
    (
        merged.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .withColumn(SLOT, slot)
        .hint("rebalance", MONTH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH, SLOT)
        .parquet(path)
    )
