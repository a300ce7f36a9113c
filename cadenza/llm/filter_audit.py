"""How the filters of a corpus interact: what each removes in every possible order.

The words of all documents form one sparse matrix, document by word. Words
have global numbers, and the matrix is kept in shards. Its row sums are
the documents' lengths and its nonzero counts their distinct words, which
decide the first two filters. The other filters look at characters and at
earlier copies of the whole text. Afterwards a document is only the set of
filters it fails, and all orders of the filters are worked out from the
number of documents with each such set.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cadenza.llm.sources import saved, small_enough
from cadenza.llm.word_shards import one_list, shard_words, unpacked, word_shards

#: A: few words. B: few distinct words. C: many capitals. D: symbols. E: copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
TRAITS = "n_chars int, n_capitals int, symbols boolean, digest binary"
BYTES = np.arange(256)
CAPITAL = (BYTES >= 65) & (BYTES <= 90)


def text_traits(texts: pa.Array) -> dict[str, pa.Array]:
    """What the character filters need of each text, and a 128-bit digest that names it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    capitals = np.flatnonzero(CAPITAL[np.frombuffer(data, np.uint8)])
    return {
        "n_chars": pc.utf8_length(texts),
        "n_capitals": pa.array(np.diff(np.searchsorted(capitals, offsets)).astype(np.int32)),
        "symbols": pc.match_substring_regex(texts, SYMBOLS),
        "digest": pa.array([xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(offsets, offsets[1:])], pa.binary()),
    }


def _numbered(shard: pa.Table, known: pa.Table) -> pa.Table:
    """One shard with global word numbers as columns; ``known`` has those of words that an earlier place has too."""
    starts, places, counts = (unpacked(shard[name][0].as_py()) for name in ("starts", "places", "counts"))
    ids = _place(shard["shard"][0].as_py(), np.arange(places.max(initial=-1) + 1, dtype=np.int64))
    ids[known["place"].to_numpy()] = known["id"].to_numpy()
    return pa.table([shard["docs"], *map(one_list, (starts, ids[places], counts))], names=["docs", "starts", "columns", "counts"])


def _summed(shard: pa.Table) -> pa.Table:
    """The documents of a numbered shard with their row sums and nonzero counts."""
    docs, starts, counts = (shard[name].combine_chunks().flatten() for name in ("docs", "starts", "counts"))
    totals = np.concatenate(([0], np.cumsum(counts.to_numpy(), dtype=np.int64)))
    starts = starts.to_numpy()
    names = [*(field.name for field in docs.type), "n_words", "n_distinct"]
    return pa.table([*docs.flatten(), pa.array(np.diff(totals[starts])), pa.array(np.diff(starts).astype(np.int64))], names=names)


def _place(shard, place):
    """A word's number: its shard's number and its place in the shard's list."""
    return shard * (1 << 31) + place


def _with_numbers(shards: DataFrame, job: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType) -> DataFrame:
    """Apply a job to every shard and the numbers of its words.

    A word's number is the place of its first occurrence in all shards. Only
    words that have an earlier place than their own are sent to a shard.
    """
    words = shard_words(shards).withColumn("own", _place(F.col("shard"), F.col("place")))
    known = words.withColumn("id", F.min("own").over(Window.partitionBy("word"))).where("id < own").select("shard", "place", "id")
    return shards.drop("words").groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(job, schema)


def term_matrix(shards: DataFrame) -> DataFrame:
    """The document-term matrix of ``word_shards``: for each shard its docs and the starts, columns and counts of their rows.

    A column is a word's number, the same in all shards.
    """
    schema = StructType([shards.schema["docs"], *StructType.fromDDL("starts array<int>, columns array<long>, counts array<int>").fields])
    return _with_numbers(shards, _numbered, schema)


def document_sums(shards: DataFrame) -> DataFrame:
    """The docs of the term matrix, one row each, with n_words (row sums) and n_distinct (nonzero counts)."""
    fields = shards.schema["docs"].dataType.elementType.fields
    sums = [StructField("n_words", LongType()), StructField("n_distinct", LongType())]
    return _with_numbers(shards, lambda shard, known: _summed(_numbered(shard, known)), StructType([*fields, *sums]))


def failed_filters(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, part (its source, empty if null) and failed, the filters it fails as bits from A up.

    A null text is empty. Of rows with equal texts, those with the smallest
    doc_id pass the copy filter, and so do rows without an id.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text")
    rows = saved(document_sums(word_shards(named, ["doc_id", "part"], traits=text_traits, trait_fields=TRAITS)))
    copied = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(small_enough(saved(copied), 60), "digest", "left")
    failures = [
        F.col("n_words") < LEAST_WORDS,
        100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
        100 * F.col("n_capitals").cast("long") > MOST_CAPITALS_PERCENT * F.col("n_chars"),
        F.col("symbols"),
        F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)),
    ]
    return rows.select("doc_id", "part", sum((f.cast("int") * (1 << i) for i, f in enumerate(failures)), F.lit(0)).alias("failed"))


def _steps() -> Column:
    """All orders of the filters and their steps, with the bits of the step's own filter and of those before it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            steps.append({"filter_order": "".join(order), "step": step, "own": own, "before": before})
            before |= own
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for each part of the corpus.

    Returns part, filter_order (such as ``BADCE``), step and counts of
    documents: kept after the step, removed by it, redundant (they fail its
    filter too, but were gone before), unique_fails (they fail no other
    filter), good_lost and toxic_lost (removed here and labelled so), and
    shapley: what its filter removes, summed over all orders. ``labels`` may
    cover any part of the documents; of several labels for one document any
    counts. Repeated rows count as often as they occur. An empty table has no parts.
    """
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    sets = (
        failed_filters(docs)
        .join(marked, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )
    at_step = sets.select("*", F.inline(_steps()))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    share = F.lit(factorial(len(FILTERS))) / F.greatest(F.bit_count("failed"), F.lit(1))

    def total(value: Column | str, where: Column) -> Column:
        return F.sum(F.when(where, value).otherwise(0)).cast("long")

    return at_step.groupBy("part", "filter_order", "step").agg(
        total(F.col("n"), ~fails & ~gone).alias("kept"),
        total(F.col("n"), fails & ~gone).alias("removed"),
        total(F.col("n"), fails & gone).alias("redundant"),
        total(F.col("n"), F.col("failed") == F.col("own")).alias("unique_fails"),
        total(F.col("good"), fails & ~gone).alias("good_lost"),
        total(F.col("toxic"), fails & ~gone).alias("toxic_lost"),
        total(F.col("n") * share.cast("long"), fails).alias("shapley"),
    )
