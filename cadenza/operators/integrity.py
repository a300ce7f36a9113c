"""Key, reference and column-rule checks.

Parquet enforces no constraint, so the declared ones (``cadenza.schemas``)
are checked as jobs. Each check groups the child column first, so the join
to the parent (or the report) sees one row per distinct value rather than
one per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.schemas import FOREIGN_KEYS, NULLABLE, PRIMARY_KEYS, SCHEMAS, ForeignKey, max_length, string_columns


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_text(columns: Iterable[str]) -> F.Column:
    """Key parts joined with '|', a null part as '', integers in decimal."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws("|", *parts)


def check_primary_key(df: DataFrame, key: Iterable[str], table_name: str) -> DataFrame:
    """Key values held by two or more rows (exact repeats included) or with a null part.

    Columns: table_name, key_value, n.
    """
    key = list(key)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"), F.max(any_null.cast("int")).alias("has_null"))
        .where((F.col("n") > 1) | (F.col("has_null") == 1))
        .select(F.lit(table_name).alias("table_name"), key_text(key).alias("key_value"), "n")
    )


def primary_key_violations(tables: Mapping[str, DataFrame], names: Iterable[str] | None = None) -> DataFrame:
    """Duplicate or null primary keys of every keyed table."""
    names = list(names) if names is not None else list(PRIMARY_KEYS)
    return _union_all([check_primary_key(tables[t], PRIMARY_KEYS[t], t) for t in names])


def _orphans(child: DataFrame, fk: ForeignKey, parents: list[DataFrame]) -> DataFrame:
    rows = child if fk.where is None else child.where(F.expr(fk.where))
    values = rows.where(F.col(fk.column).isNotNull()).groupBy(F.col(fk.column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    for parent in parents:
        values = values.join(parent, "value", "left_anti")
    return values


def foreign_key_orphans(tables: Mapping[str, DataFrame], edges: Iterable[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """Reference values that point at no row of their parent table; null references are allowed.

    Edges of the same child column and condition are alternatives (a
    ``pays`` party may be a label or a host); a value is an orphan when it
    matches none of them. One row per (table, column, value), ``n`` the
    child rows holding it. Columns: table_name, column_name, value, n.
    """
    groups: dict[tuple[str, str, str | None], list[ForeignKey]] = {}
    for fk in edges:
        groups.setdefault((fk.table, fk.column, fk.where), []).append(fk)
    found = []
    for (table, column, _), fks in groups.items():
        parents = [
            tables[fk.parent].select(F.col(fk.parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()
            for fk in fks
        ]
        found.append(_orphans(tables[table], fks[0], parents).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n"
        ))
    return (
        _union_all(found)
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def check_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Rows breaking each column's not-null and length rules, in one pass over the table.

    Every rule that applies gets a row, 0 included; a null never breaks a
    length rule. Columns: table_name, column_name, rule, n.
    """
    schema = SCHEMAS[table_name]
    nullable = NULLABLE.get(table_name, frozenset())
    rules: list[tuple[str, str, F.Column]] = []
    for field in schema.fields:
        if field.name not in nullable:
            rules.append((field.name, "not_null", F.col(field.name).isNull()))
    for name in string_columns(table_name):
        rules.append((name, "max_length", F.length(name) > max_length(table_name, name)))
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    stack = ", ".join(f"'{col}', '{rule}', r{i}" for i, (col, rule, _) in enumerate(rules))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(rules)}, {stack}) as (column_name, rule, n)"),
    ).select("table_name", "column_name", "rule", F.col("n").cast("bigint").alias("n"))


def column_rule_violations(tables: Mapping[str, DataFrame], names: Iterable[str] | None = None) -> DataFrame:
    """Column-rule counts for every table (one aggregate pass per table)."""
    names = list(names) if names is not None else list(SCHEMAS)
    return _union_all([check_columns(tables[t], t) for t in names])


def ambiguous_keys(df: DataFrame, key: Iterable[str], table_name: str) -> DataFrame:
    """Keys still shared by different rows once exact repeats are dropped.

    Such keys make a payment ambiguous (which row's rate or fee applies?),
    so a close refuses to run while any exists. A key holds different rows
    exactly when the smallest and largest of its rows differ, which one
    grouped aggregate with a map-side partial step finds, with no separate
    de-duplication shuffle. Columns: table_name, key_value, n (rows).
    """
    key = list(key)
    row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(*key)
        .agg(F.min(row).alias("_low"), F.max(row).alias("_high"), F.count(F.lit(1)).alias("n"))
        .where(F.col("_low") != F.col("_high"))
        .select(F.lit(table_name).alias("table_name"), key_text(key).alias("key_value"), "n")
    )
