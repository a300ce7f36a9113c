"""How the vocabulary of each source differs from its language and from the language's other sources.

Texts are factored into chunks, the runs between white space, which are
counted once per document. Each distinct chunk of the whole corpus is cut
into terms once, and the terms are joined back to the shards that hold the
chunk. A document lies within one shard, so a shard knows in how many of its
documents a term occurs, and sums over shards are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.sources import saved, small_enough
from cadenza.llm.word_shards import shard_words, unpacked, word_shards

#: Letters: A-Z, a-z and everything beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_DOCUMENTS = 30
#: Added to every count, so that no term has probability 0.
PRIOR = 5
SCALE = 1_000_000_000
TOP_TERMS = 50


def _term_counts(shard: pa.Table, terms: pa.Table) -> pa.Table:
    """For each language and term in one shard: its documents, its sources and its occurrences n in each of them."""
    order = np.argsort(terms["place"].to_numpy(), kind="stable")
    words = terms["term"].combine_chunks().dictionary_encode()
    place, term = terms["place"].to_numpy()[order], words.indices.to_numpy()[order]
    starts, places, counts = (unpacked(shard[name][0].as_py()) for name in ("starts", "places", "counts"))
    lang, source = (column.dictionary_encode() for column in shard["docs"].combine_chunks().flatten().flatten())

    # Every use of a chunk becomes one row for each of its terms.
    first = np.searchsorted(place, np.arange(places.max(initial=-1) + 2))
    each = np.diff(first)[places]
    use = np.repeat(np.arange(len(places)), each)
    found = term[np.arange(len(use)) - np.repeat(np.cumsum(each) - each, each) + first[places[use]]]
    doc = np.repeat(np.arange(len(lang)), np.diff(starts))[use]

    def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(keys, return_inverse=True)
        return keys, np.bincount(at, values, len(keys)).astype(np.int64)

    size, sources = max(1, len(words.dictionary)), max(1, len(source.dictionary))
    cells, n = summed(doc * np.int64(size) + found, counts[use])
    doc, found = cells // size, cells % size
    cell = lang.indices.to_numpy()[doc] * np.int64(size) + found
    of_source, n = summed(cell * sources + source.indices.to_numpy()[doc], n)
    cells, documents = summed(cell, np.ones(len(cell)))
    offsets = pa.array(np.searchsorted(of_source // sources, np.append(cells, cells[-1:] + 1)).astype(np.int32))
    if not len(cells):
        offsets = pa.array([0], pa.int32())
    columns = [
        lang.dictionary.take(pa.array(cells // size)),
        words.dictionary.take(pa.array(cells % size)),
        pa.array(documents),
        pa.ListArray.from_arrays(offsets, source.dictionary.take(pa.array(of_source % sources))),
        pa.ListArray.from_arrays(offsets, pa.array(n)),
    ]
    # Rows that differ only in their term stand together, so that they compress well.
    alike = np.lexsort((documents, of_source[offsets.to_numpy()[:-1]] % sources, cells // size, np.diff(offsets)))
    return pa.table(columns, names=["lang", "term", "documents", "source", "n"]).take(pa.array(alike))


def kept_terms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups (lang, source) of the documents, and how often (n) each group has each term that its language keeps."""
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    shards = word_shards(docs.select(*names, "text"), ["lang", "source"])
    groups = saved(shards.select(F.inline("docs")).distinct())

    # Rows with the same chunk stand together; the first of them is cut, and the others take its terms over.
    same = Window.partitionBy("word").orderBy("shard")
    cut = F.regexp_extract_all(F.translate("word", UPPER, LOWER), F.lit(TERM), F.lit(0))
    chunks = shard_words(shards).withColumn("terms", F.when(F.row_number().over(same) == 1, cut))
    terms = chunks.withColumn("terms", F.first("terms").over(same)).select("shard", "place", F.explode("terms").alias("term"))

    schema = "lang string, term string, documents long, source array<string>, n array<long>"
    counts = shards.drop("words").groupBy("shard").cogroup(terms.groupBy("shard")).applyInArrow(_term_counts, schema)
    documents = F.sum("documents").over(Window.partitionBy("lang", "term"))
    kept = counts.withColumn("documents", documents).where(F.col("documents") >= LEAST_DOCUMENTS)
    uses = kept.select("lang", "term", F.inline(F.arrays_zip("source", "n")))
    return groups, uses.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * terms)), exactly."""
    return F.lit(1) + F.call_function("div", (count + PRIOR).cast("decimal(28,0)") * F.lit(SCALE), (total + PRIOR * terms).cast("decimal(28,0)"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def compare_sources(docs: DataFrame) -> DataFrame:
    """Distances between the sources of a language, and each source's most typical terms.

    A language keeps the terms that at least LEAST_DOCUMENTS of its documents
    hold. Within these, every source gives each term a smoothed share in
    whole billionths. Returns lang, source, part, item, value and rank (from 1,
    by falling value and rising item). Part ``pair`` has each other source
    and the sum of the differences of all shares; part ``term`` the TOP_TERMS
    terms whose share exceeds the language's most. Null texts, languages and
    sources count as empty ones, and repeated rows as often as they occur. A
    source without kept terms has pairs only; an empty table gives no rows.
    """
    groups, uses = kept_terms(docs)
    uses = saved(uses)
    kept = saved(uses.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")))
    own = saved(uses.join(kept, ["lang", "term"]))

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = own.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = saved(groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))

    shares = own.join(small_enough(groups, 200), ["lang", "source"])
    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    typical = _ranked(shares.select("lang", "source", F.col("term").alias("item"), (p - q).alias("value")).where("value > 0"), "term").where(F.col("rank") <= TOP_TERMS)

    # All sources' shares of a term side by side; each pair's differences are summed before they are shuffled.
    sources = saved(groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.first("terms").alias("terms")))
    by_term = own.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"))
    share = F.transform("sources", lambda s: _share(F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0)), s["total"], F.col("terms")))
    rows = by_term.join(small_enough(sources, 50 * groups.count()), "lang").select("lang", share.alias("shares")).select("lang", "shares", F.posexplode("shares").alias("a", "p"))
    differences = rows.select("lang", "a", "p", F.posexplode("shares").alias("b", "q")).groupBy("lang", "a", "b").agg(F.sum(F.abs(F.col("p") - F.col("q"))).alias("value"))
    pairs = sources.select("lang", "sources", F.posexplode("sources.source").alias("a", "source")).select("lang", "a", "source", F.posexplode("sources.source").alias("b", "item"))
    pairs = pairs.where("a <> b").join(differences, ["lang", "a", "b"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    return _ranked(pairs, "pair").unionByName(typical)
