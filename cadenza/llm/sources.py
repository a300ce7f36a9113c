"""Reading corpus tables and cutting lineage in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators.graph import ensure_checkpoint_dir
from cadenza.session import new_work_dir
from cadenza.sources.tables import table_path

#: A side is sent to every executor only up to this size; beyond it the join shuffles.
BROADCAST_BYTES = 32 << 20


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table (documents, pages, labels) with the types its files have."""
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the session's shared checkpoint folder, so that later jobs do not compute them again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows as a Parquet table in the shared checkpoint folder, from which later jobs read only the columns they need."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows.parquet"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_enough(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a saved DataFrame for broadcast if its rows take at most BROADCAST_BYTES; else leave the join to Spark."""
    return df.hint("broadcast") if df.count() * row_bytes <= BROADCAST_BYTES else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of the DataFrame is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
