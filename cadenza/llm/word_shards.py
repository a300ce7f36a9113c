"""Sparse word counts of documents, in shards.

A shard covers a run of documents: a list of its distinct words, and for each
document which of them occur how often, as the rows of a compressed sparse
matrix (``starts`` of the rows, ``places`` of the words in the list,
``counts``). These are kept as bytes; see ``packed``. Work on words then shuffles each word once per shard instead of
once per document.

Words are runs of characters other than space and ``\\t`` to ``\\r``; case counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from cadenza.llm.sources import written

#: Text of one shard; a longer document is a shard of its own.
SHARD_BYTES = 32 << 20
#: Room for the shards of one task in their numbers.
SHARD_BITS = 12


def packed(values: np.ndarray) -> bytes:
    """32-bit integers as their lowest bytes, then their second ones and so on, which compresses well."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The integers that ``packed`` was given."""
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def counted_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of some texts, and the starts, places and counts of the texts' rows."""
    pieces = pc.ascii_split_whitespace(texts)
    words, rows = pieces.flatten(), pc.list_parent_indices(pieces)
    real = pc.greater(pc.binary_length(words), 0)
    words, rows = words.filter(real).dictionary_encode(), rows.filter(real).to_numpy()
    size = max(1, len(words.dictionary))
    cells, counts = np.unique(rows * np.int64(size) + words.indices.to_numpy(), return_counts=True)
    starts = np.searchsorted(cells, np.arange(len(texts) + 1) * np.int64(size))
    return words.dictionary, starts, cells % size, counts


def _cuts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Borders of runs of texts that stay within SHARD_BYTES."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + SHARD_BYTES, "right")))
        yield begin, end
        begin = end


def one_list(values: pa.Array | np.ndarray) -> pa.Array:
    """All values as a single list."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def word_shards(
    docs: DataFrame,
    columns: list[str],
    text_column: str = "text",
    traits: Callable[[pa.Array], dict[str, pa.Array]] | None = None,
    trait_fields: str = "",
) -> DataFrame:
    """Count the words of every document; a null text has none.

    Returns one row per shard: shard (its number), docs (for each document a
    struct of ``columns`` and of what ``traits`` finds in the texts, with
    the types in ``trait_fields``), words, starts, places and counts. The
    rows are written to the shared checkpoint folder. An empty table has no shards.
    """
    found = docs.select(*columns, F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text"))
    fields = [*found.schema.fields[:-1], *(StructType.fromDDL(trait_fields).fields if trait_fields else [])]
    names = [f.name for f in fields]
    schema = StructType(
        [
            StructField("shard", LongType()),
            StructField("docs", ArrayType(StructType(fields))),
            StructField("words", ArrayType(StringType())),
            *(StructField(name, BinaryType()) for name in ("starts", "places", "counts")),
        ]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << SHARD_BITS
        for batch in batches:
            for begin, end in _cuts(batch.column(len(columns))):
                part = batch.slice(begin, end - begin)
                texts = part.column(len(columns))
                own = [*part.columns[:-1], *(traits(texts).values() if traits else ())]
                words, *matrix = counted_words(texts)
                row = [one_list(pa.StructArray.from_arrays(own, names)), one_list(words), *(pa.array([packed(x)]) for x in matrix)]
                yield pa.RecordBatch.from_arrays([pa.array([number]), *row], names=schema.names)
                number += 1

    return written(found.mapInArrow(count, schema), "word-shards")


def shard_words(shards: DataFrame) -> DataFrame:
    """Every distinct word of every shard: shard, place and word."""
    # A new column, so that the words can be grouped with their shards again.
    return shards.select(F.col("shard").alias("shard"), F.posexplode("words").alias("place", "word"))
