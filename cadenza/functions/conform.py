"""Bring raw columns to their declared types when loading.

Raw exports do not always carry the declared types: months come as text
such as ``Jan 2025`` (which does not sort by time), durations as clock
times such as ``0:3:30``, flags as 0/1 and counters in narrower integers.
Every conversion is a built-in column expression, so it runs inside the
scan's generated code. A value that cannot be read as its declared type
stops the load with the table and column named, rather than turning into
a null that the column checks could not tell from a missing value.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text forms a date or month column is accepted in, tried in this order.
DATE_PATTERNS = ("yyyy-MM-dd", "MMM yyyy", "yyyy-MM")

# Columns holding a duration in whole seconds.
DURATION_COLUMNS = frozenset({"duration_s"})


def date_from_text(text: Column) -> Column:
    """An ISO date, a month as ``Jan 2025`` or a month as ``2025-01``; null when none fits."""
    trimmed = F.trim(text)
    return F.coalesce(*[F.try_to_date(trimmed, p) for p in DATE_PATTERNS])


def seconds_from_clock(text: Column) -> Column:
    """Seconds of a clock duration (``h:m:s``, ``m:s`` or plain seconds); null when malformed.

    Each part may be any whole or decimal number; fractions of the total are
    dropped.
    """
    parts = F.split(F.trim(text), ":")
    total = F.aggregate(
        parts, F.lit(0.0).cast("double"), lambda acc, part: acc * 60 + part.try_cast("double")
    )
    return F.when(F.size(parts) <= 3, F.floor(total)).cast("int")


def _converted(name: str, source: T.DataType, target: T.DataType) -> Column | None:
    """The parsing expression for a text column, or None when a plain cast does."""
    if not isinstance(source, T.StringType):
        return None
    if isinstance(target, T.DateType):
        return date_from_text(F.col(name))
    if name in DURATION_COLUMNS and isinstance(target, T.IntegralType):
        return seconds_from_clock(F.col(name)).cast(target)
    return None


def conform(df: DataFrame, schema: T.StructType, nullable: Collection[str], table: str) -> DataFrame:
    """Select ``schema``'s columns from ``df``, converted to their declared types.

    A nullable column the raw data lacks is filled with nulls; a missing
    required column is an error. Columns not in the schema are dropped.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in nullable]
    if missing:
        raise ValueError(f"{table}: required columns missing from the raw data: {missing}")
    columns = []
    for field in schema.fields:
        if field.name not in present:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source = present[field.name]
        parsed = _converted(field.name, source, field.dataType)
        if parsed is None:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        raw = F.col(field.name)
        failure = F.raise_error(
            F.concat(F.lit(f"{table}.{field.name}: cannot read '"), raw, F.lit(f"' as {field.dataType.simpleString()}"))
        )
        columns.append(
            F.when(raw.isNull(), F.lit(None).cast(field.dataType))
            .otherwise(F.coalesce(parsed, failure.cast(field.dataType)))
            .alias(field.name)
        )
    return df.select(*columns)
