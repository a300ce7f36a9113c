"""Table access by name under a root folder.

A table ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder of
files, possibly partitioned by month). Clean tables are always read with
their declared schema, so a file with drifted types fails loudly instead of
being guessed. Raw exports in other forms, which the loader turns into clean
tables, are read with a schema stated for them and converted column by column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cadenza.functions.conform import conform
from cadenza.schemas import MONTH_PARTITIONED, NULLABLE, RECORD_SCHEMAS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of one table with its declared schema."""
    schema = SCHEMAS.get(name) or RECORD_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def read_raw_table(spark: SparkSession, root: str, name: str, raw_schema: StructType | str | None = None) -> DataFrame:
    """Scan a raw export of a table, whose own columns ``raw_schema`` states, and convert it to the declared schema.

    Without ``raw_schema`` the export has the declared types already.

    Text months and dates, clock-time durations, 0/1 flags and narrower
    numbers are converted; missing optional columns become null.
    """
    raw = spark.read.schema(raw_schema or SCHEMAS[name]).parquet(table_path(root, name))
    return conform(raw, SCHEMAS[name], NULLABLE.get(name, frozenset()), name)


def write_table(df: DataFrame, root: str, name: str, partition_by: Iterable[str] | None = None) -> str:
    """Write a table, replacing any previous copy; history tables are partitioned by month."""
    path = table_path(root, name)
    if partition_by is None:
        partition_by = ["month"] if name in MONTH_PARTITIONED else []
    writer = df.write.mode("overwrite")
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.parquet(path)
    return path


class Tables(Mapping[str, DataFrame]):
    """Lazily read tables of one root folder, each scanned with its schema.

    Individual tables can be replaced (for example by a cleaned or changed
    copy) without touching the files: ``tables.replace(songs=new_songs)``.
    """

    def __init__(self, spark: SparkSession, root: str | None, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in SCHEMAS and name not in RECORD_SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def without_repeats(self, names: Iterable[str]) -> "Tables":
        """The same tables, of which those named count identical rows once."""
        return self.replace(**{name: self[name].distinct() for name in names})
