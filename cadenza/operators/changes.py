"""Bulk changes to tables: append, update, increment, delete, re-key and upsert.

Parquet tables cannot be edited in place, so every change takes a table and
a DataFrame of changes and returns the new table (and, where a constraint
applies, the rows it refused with the reason). Writing the result to a new
location is the caller's step (``cadenza.plans.changes``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_rows(
    table: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    parents: Iterable[tuple[str, DataFrame, str]] = (),
) -> tuple[DataFrame, DataFrame]:
    """Append rows, rejecting key clashes and orphans.

    ``parents`` lists ``(column, parent_table, parent_column)``; a non-null
    value with no parent row is an orphan. Each new row gets a status:
    ``duplicate_key`` when its key already exists in ``table``, else
    ``orphan_<column>`` for the first missing parent, else ``appended``.
    Returns ``(new_table, statuses)`` where statuses are the batch rows with
    a ``status`` column.
    """
    key = list(key)
    # The table and its parents are probed with the batch's values (a semi
    # join whose batch side can be broadcast), so only matching keys leave
    # the scan, instead of de-duplicating every key of the table.
    existing = (
        table.select(*key).join(new.select(*key).distinct(), key, "left_semi").distinct().withColumn("_clash", F.lit(True))
    )
    checked = new.join(existing, key, "left")
    status = F.when(F.col("_clash"), F.lit("duplicate_key"))
    flags = []
    for column, parent, parent_column in parents:
        flag = f"_has_{column}"
        wanted = new.select(column).where(F.col(column).isNotNull()).distinct()
        found = (
            parent.select(F.col(parent_column).alias(column))
            .join(wanted, column, "left_semi")
            .distinct()
            .withColumn(flag, F.lit(True))
        )
        checked = checked.join(found, column, "left")
        status = status.when(F.col(column).isNotNull() & F.col(flag).isNull(), F.lit(f"orphan_{column.removesuffix('_id')}"))
        flags.append(flag)
    statuses = checked.withColumn("status", status.otherwise(F.lit("appended"))).drop("_clash", *flags)
    accepted = statuses.where(F.col("status") == "appended").select(*table.columns)
    return table.unionByName(accepted), statuses


def update_rows(
    table: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    default: Mapping[str, object] | None = None,
) -> DataFrame:
    """Set attributes from ``changes`` (key columns plus the columns to set).

    A matched row takes the change's value, null included; an unmatched
    row keeps its value, or takes ``default[column]`` when given.
    """
    key = list(key)
    columns = [c for c in changes.columns if c not in key]
    matched = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_matched", F.lit(True))
    joined = table.join(matched, key, "left")
    out = []
    for name in table.columns:
        if name in columns:
            dtype = table.schema[name].dataType
            keep = F.col(name) if not default or name not in default else F.lit(default[name]).cast(dtype)
            out.append(F.when(F.col("_matched"), F.col(f"_new_{name}").cast(dtype)).otherwise(keep).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def increment_counters(table: DataFrame, deltas: DataFrame, key: Sequence[str], column: str, delta: str = "delta") -> DataFrame:
    """Add summed deltas to a counter; rows without deltas stay as they are, a null counter stays null."""
    key = list(key)
    summed = deltas.groupBy(*key).agg(F.sum(delta).alias("_delta"))
    dtype = table.schema[column].dataType
    return table.join(summed, key, "left").select(
        *[
            (F.col(c) + F.coalesce(F.col("_delta"), F.lit(0))).cast(dtype).alias(c) if c == column else F.col(c)
            for c in table.columns
        ]
    )


def delete_rows(
    table: DataFrame,
    keys: DataFrame,
    key: Sequence[str],
    children: Iterable[tuple[DataFrame, Sequence[str]]],
) -> tuple[DataFrame, DataFrame]:
    """Delete rows by key, refusing those still referenced by a child table.

    ``children`` lists ``(child_table, child_columns)`` whose columns point
    at ``key``. Returns ``(new_table, statuses)``, statuses being one row
    per requested key with ``blocked`` or ``deleted``.
    """
    key = list(key)
    requested = keys.select(*key).distinct()
    referenced = None
    for child, columns in children:
        # Only references to a requested key leave the child's scan (the
        # requested keys are the side that can be broadcast).
        refs = child.select(*[F.col(c).alias(k) for c, k in zip(columns, key)]).join(requested, key, "left_semi")
        referenced = refs if referenced is None else referenced.unionByName(refs)
    if referenced is None:
        statuses = requested.withColumn("status", F.lit("deleted"))
        return table.join(requested, key, "left_anti"), statuses
    blocked = referenced.distinct().withColumn("_blocked", F.lit(True))
    statuses = requested.join(blocked, key, "left").select(
        *key, F.when(F.col("_blocked"), F.lit("blocked")).otherwise(F.lit("deleted")).alias("status")
    )
    deleted = statuses.where(F.col("status") == "deleted").select(*key)
    return table.join(deleted, key, "left_anti"), statuses


def rekey(table: DataFrame, column: str, mapping: DataFrame, where: F.Column | None = None) -> tuple[DataFrame, F.Column]:
    """Rename values of ``column`` through ``mapping`` (``old, new``), like ON UPDATE CASCADE.

    Only rows matching ``where`` (all when None) are renamed; values not in
    the mapping stay. Returns the new table and the flag column name
    ``_renamed`` marking changed rows (dropped by callers after counting).
    """
    pairs = mapping.select(F.col("old").alias(column), F.col("new").alias("_new")).distinct()
    joined = table.join(pairs, column, "left")
    applies = F.col("_new").isNotNull() & (F.col("_new") != F.col(column))
    if where is not None:
        applies = applies & where
    renamed = joined.withColumn("_renamed", applies).withColumn(
        column, F.when(F.col("_renamed"), F.col("_new")).otherwise(F.col(column))
    )
    return renamed.select(*table.columns, "_renamed"), F.col("_renamed")


def upsert_add(
    table: DataFrame, delta: DataFrame, key: Sequence[str], columns: str | Sequence[str] = "amount", latest: Sequence[str] = ()
) -> DataFrame:
    """Insert rows, or add to the amounts already there (insert-or-add by key).

    ``columns`` are added up; of ``latest`` columns the greater value stays.
    """
    key, columns = list(key), [columns] if isinstance(columns, str) else list(columns)
    names = [*key, *columns, *latest]
    return (
        table.select(*names)
        .unionByName(delta.select(*names))
        .groupBy(*key)
        .agg(
            *(F.sum(c).cast(table.schema[c].dataType).alias(c) for c in columns),
            *(F.max(c).alias(c) for c in latest),
        )
    )


def compare_tables(stored: DataFrame, delivery: DataFrame, key: str) -> DataFrame:
    """What a full delivery changes in a table with the same columns, both with one row per key.

    Returns the key, change (inserted, deleted, updated or unchanged),
    changed_columns (of an updated row, in alphabetical order) and the rows
    themselves as ``old`` and ``new``. Null equals null only, and text
    compares exactly.
    """
    columns = sorted(c for c in stored.columns if c != key)
    old, new = (df.select(key, F.struct(*stored.columns).alias(name)) for df, name in ((stored, "old"), (delivery, "new")))
    both = old.join(new, key, "full_outer")
    different = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
    matched = F.col("old").isNotNull() & F.col("new").isNotNull()
    both = both.withColumn("changed_columns", F.when(matched, different).otherwise(F.array().cast("array<string>")))
    change = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.size("changed_columns") > 0, "updated")
        .otherwise("unchanged")
    )
    return both.select(key, change.alias("change"), "changed_columns", "old", "new")
