"""Groups of near-duplicate documents: an exact Jaccard join on word n-grams.

Each document is the set of its distinct n-grams. Several global orders of
all n-grams are fixed, each by a hash of its own. The first n-grams of a set
in an order are its prefix, and similar sets share several n-grams of their
prefixes in *every* order. So a pair is a candidate only if it passes the
filter of each order, and only candidates have their whole sets compared.

Prefixes hold at most PREFIX n-grams. For a pair at the threshold of 0.75,
the chance that fewer than SHARED of the PREFIX smallest n-grams of its union
are common is below 1e-13 in an order. The second order is looked at only for
documents that pass the first.

Large groups are not compared pair by pair. Equal sets count as one
document. In each n-gram's group, documents are first compared with a single
one, the pivot: the one whose n-grams are most common, which tends to be the
original of a group of copies. Only documents of different components then
meet in pairs, in a further order, by rarity: n-grams that no other component
has come first, and need no partner to be counted against their document. A
copy with many edits so uses up its prefix before it reaches the n-grams that
all copies of the group share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.shingles import each_text, mixed, run_hashes, word_hashes
from cadenza.llm.sources import free_name, saved, small_enough, written
from cadenza.operators.graph import connected_components

WORDS = 5
PERCENT = 75
ORDERS, PREFIX, SHARED = 2, 64, 20
NO_ID = -(1 << 63)


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text."""
    return np.unique(run_hashes(word_hashes(text or ""), words))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64))


def ngrams(text: Column, words: int, whole: bool) -> Column:
    """A text's n-grams: their number, a digest of the set, and its prefixes in each order or else the whole set."""

    @F.arrow_udf("struct<n:bigint,digest:string,grams:array<bigint>>")
    def found(texts: pa.Array) -> pa.Array:
        sizes, digests, grams = [], [], []
        for text in each_text(texts):
            own = ngram_set(text, words)
            sizes.append(len(own))
            digests.append(xxhash.xxh3_128_hexdigest(own.tobytes()))
            if not whole:  # prefixes one after the other, all equally long
                size = min(PREFIX, len(own))
                orders = [own[:size], *(np.sort(mixed(own + np.uint64(k)))[:size] for k in range(1, ORDERS))]
                own = np.concatenate(orders)
            grams.append(own)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), _lists(grams)], ["n", "digest", "grams"])

    return found.asNondeterministic()(text)  # one run serves every column that uses the set


def _needed(n: Column) -> Column:
    """N-grams that a set of this size shares with a similar one in each order's prefixes."""
    return F.least(F.ceil(n * PERCENT / 100), F.lit(SHARED))


def _in_each_order(rows: DataFrame, keys: list[str], n: Column) -> DataFrame:
    """Keys that have enough rows in every order; ``n`` aggregates the size of their sets."""
    found = rows.groupBy(*keys).agg(*(F.count_if(F.col("place") == k).alias(f"in{k}") for k in range(ORDERS)), n.alias("n"))
    return found.where(F.least(*(F.col(f"in{k}") for k in range(ORDERS))) >= _needed(F.col("n"))).select(*keys)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose whole sets are similar enough, as links from the larger node to the smaller."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    similar = 100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared)
    return both.where(similar).select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst"))


def _apart_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes of different components that can be similar, from their whole sets (node, component, grams).

    Exact: with n-grams ordered by rarity, similar sets share one that leaves
    room for enough others behind it in both.
    """
    uses = sets.select("node", "component", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    spans = uses.groupBy("gram").agg(F.count(F.lit(1)).alias("nodes"), F.min("component").alias("low"), F.max("component").alias("high"))
    spans = saved(spans.where("low <> high").select("gram", "nodes"))
    ranked = uses.join(small_enough(spans, 24), "gram").groupBy("node", "component", "n").agg(F.sort_array(F.collect_set(F.struct("nodes", "gram"))).alias("grams"))
    # The n-grams that only this component has come before these.
    alone, prefix = F.col("n") - F.size("grams"), F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1
    ranked = ranked.withColumn("alone", alone).where(F.col("alone") < prefix)
    first = F.posexplode(F.slice("grams", F.lit(1), (prefix - F.col("alone")).cast("int"))).alias("at", "use")
    held = ranked.select("node", "component", "n", "alone", first)
    held = saved(held.select("use.gram", "node", "component", "n", (F.col("n") - F.col("alone") - F.col("at")).alias("room")))
    other = held.toDF("gram", "b", "other", "m", "space")
    possible = (100 + PERCENT) * F.least("room", "space") >= PERCENT * (F.col("n") + F.col("m"))
    return held.withColumnRenamed("node", "a").join(other, "gram").where((F.col("component") < F.col("other")) & possible).select("a", "b").distinct()


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, n_shingles and component_id.

    Two documents are linked if their sets of five-word n-grams have a
    Jaccard similarity of at least 0.75; component_id is the smallest id
    reachable by links, null only if none of them has an id. A text of fewer words is one n-gram. A text without
    words, or null, is linked with nothing. Repeated rows are linked like any
    equal texts. A row with a null id takes part and is returned with it.
    Other columns are not read.
    """
    named = docs.select(F.coalesce(F.col(id_column), F.lit(NO_ID)).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = saved(named.select("id", F.monotonically_increasing_id().alias("row"), ngrams(F.col("text"), WORDS, whole=False).alias("s")).select("id", "row", "s.*"))
    nodes = saved(rows.where("n > 0").groupBy("digest").agg(F.min("row").alias("node")))
    copies = saved(rows.select("digest", "row").join(nodes, "digest").where("row <> node").select("row"))
    hopeful = rows.where("n > 0").join(small_enough(copies, 16), "row", "left_anti").select(F.col("row").alias("node"), "id", "n", "digest", "grams")
    orders = []
    for place in range(ORDERS):
        size = (F.size("grams") / ORDERS).cast("int")
        uses = hopeful.select("node", "n", F.explode(F.slice("grams", size * place + 1, size)).alias("gram"))
        common = uses.groupBy("gram").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
        orders.append(saved(uses.join(common, "gram").withColumn("place", F.lit(place))))
        passed = saved(orders[-1].groupBy("node").agg(F.count(F.lit(1)).alias("common"), F.first("n").alias("n")).where(F.col("common") >= _needed(F.col("n"))).select("node"))
        hopeful = saved(hopeful.join(small_enough(passed, 16), "node", "left_semi"))
    shared = orders[0].unionByName(orders[1])
    support = shared.groupBy("node").agg(F.sum("documents").alias("support"))
    shared = saved(shared.join(small_enough(passed, 16), "node", "left_semi").join(support, "node"))

    def sets_of(ends: DataFrame) -> DataFrame:
        """Whole sets of distinct nodes."""
        wanted = saved(hopeful.select("node", "id", "digest").join(ends, "node"))
        texts = named.join(small_enough(wanted.select("id").distinct(), 16), "id", "left_semi")
        sets = texts.select("id", ngrams(F.col("text"), WORDS, whole=True).alias("s")).select("id", "s.digest", "s.grams")
        return saved(sets.join(small_enough(wanted, 100), ["id", "digest"]).select("node", "grams"))

    pivots = shared.groupBy("place", "gram").agg(F.max(F.struct("support", "node")).alias("pivot"))
    stars = shared.join(pivots, ["place", "gram"]).where("node <> pivot.node").select(F.col("node").alias("a"), F.col("pivot.node").alias("b"), "place", "n")
    pairs = saved(_in_each_order(stars, ["a", "b"], F.first("n")))
    ends = pairs.select("a").unionByName(pairs.select(F.col("b").alias("a"))).distinct().toDF("node")
    links = saved(_verified(pairs, sets_of(ends)).distinct())
    groups = saved(connected_components(links))

    # What is left are links between components, met in the n-grams that several components share.
    apart = shared.join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_grams = apart.groupBy("place", "gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = apart.join(mixed_grams.select("place", "gram"), ["place", "gram"])
    ends = saved(_in_each_order(apart, ["node", "component"], F.first("n")))
    sets = sets_of(ends.select("node"))
    pairs = saved(_apart_pairs(sets.join(small_enough(ends, 16), "node")))
    more = saved(_verified(pairs, sets).distinct())
    if not more.isEmpty():
        groups = saved(connected_components(links.unionByName(more).distinct()))

    members = rows.join(nodes, "digest", "left").join(groups.withColumnRenamed("id", "node"), "node", "left")
    members = members.select("id", "n", F.coalesce("component", "node").alias("component"))
    given = F.when(F.col("id") != NO_ID, F.col("id"))
    firsts = members.where("component is not null").groupBy("component").agg(F.min(given).alias("first"))
    return members.join(firsts, "component", "left").select(
        given.alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("first", given).alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest doc_id; columns stay.

    Rows are told apart by a number of their own, as ids may be null or
    repeat. A row with a null id stays only if its group has no other.
    """
    row = free_name(docs, "row")
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = saved(similar_groups(numbered, row).join(numbered.select(row, "doc_id"), row))
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.col(row).alias("row"))
    firsts = groups.groupBy("component_id").agg(F.min(order)["row"].alias(row))
    gone = saved(groups.select(row).join(firsts, row, "left_anti"))
    return numbered.join(small_enough(gone, 16), row, "left_anti").select(*docs.columns)
