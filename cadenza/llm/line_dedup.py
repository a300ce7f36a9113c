"""Removing lines that repeat an earlier line, exactly or nearly.

A line is the set of its five-word runs, and two lines match at a Jaccard
similarity of 0.75. A shorter line has no runs, so only exact repeats match
it. The join is exact. The runs of every line are ordered by
rarity: their frequencies are counted in a table of fixed size, which
suffices to put common runs last. Matching lines share one of the first runs
(the prefix); their lengths and the places of the shared run must leave room
for enough overlap; and what is left has its whole sets compared. A key of
all its words joins every line's prefix, so one grouping finds exact copies
too. Each line first meets only the earliest line with the same key, so large
groups of alike lines are settled without all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.shingles import each_text, mixed, placed_word_hashes, powers_of_base, run_hashes
from cadenza.llm.sources import free_name, saved, small_enough, written

WORDS, PERCENT = 5, 75
#: Counters for the frequencies of runs.
BUCKETS = 1 << 16
#: A run's order is the rank of its bucket's count, then its hash in this many bits.
HASH_BITS = 47
#: Bytes of text whose lines are hashed together.
BYTES_AT_ONCE = 1 << 19
#: What names a line: its document, its number there and a mark that tells texts under one id apart.
LINE = ["doc", "number", "mark"]
OTHER = [f"{c}2" for c in LINE]
KEYS = "run long, doc long, number int, mark long, n int, at int"
GROUPED = f"{KEYS}, doc2 long, number2 int, mark2 long, n2 int, at2 int"
SETS = "doc long, number int, mark long, runs array<long>"
#: The place of the key of all words; runs are counted from 0.
WHOLE = -1


def text_groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts hashed together: their bytes with a line break after each, and each line's text (row) and number there."""
    group, rows, size = [], [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.array([text.count(b"\n") + 1 for text in group])
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.frombuffer(b"\n".join([*group, b""]), np.uint8), np.repeat(rows, counts), number

    for row, text in enumerate(each_text(texts)):
        if text:
            group.append(text.encode())
            rows.append(row)
            size += len(group[-1])
        if size >= BYTES_AT_ONCE:
            yield joined()
            group, rows, size = [], [], 0
    if group:
        yield joined()


def line_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and the line of each, and runs within a line and the line of each."""
    words, starts = placed_word_hashes(data)
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    if len(words) < WORDS:
        return words, line, words[:0], line[:0]
    inside = line[: 1 - WORDS] == line[WORDS - 1 :]
    return words, line, run_hashes(words, WORDS)[inside] & np.uint64((1 << HASH_BITS) - 1), line[: 1 - WORDS][inside]


def run_ranks(texts: DataFrame) -> np.ndarray:
    """For each bucket of runs, the rank of its count among all buckets."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for data, _, _ in text_groups(batch.column(0)):
                total += np.bincount((line_runs(data)[2] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    ranks = np.empty(BUCKETS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(BUCKETS, dtype=np.uint64)
    return ranks


def distinct_runs(runs: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of each line in ascending order, and the line of each."""
    order = np.lexsort((runs, line))
    runs, line = runs[order], line[order]
    new = np.concatenate(([True], (runs[1:] != runs[:-1]) | (line[1:] != line[:-1])))[: len(runs)]
    return runs[new], line[new]


def line_keys(texts: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Keys by which lines meet (KEYS): the rarest runs of each and one of all its words; n is the number of its runs."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, mark = batch.column(0), batch.column(1)
            for data, row, number in text_groups(batch.column(2)):
                words, word_line, runs, line = line_runs(data)
                if not len(words):
                    continue
                runs, line = distinct_runs(runs + (ranks[(runs % np.uint64(BUCKETS)).astype(np.int64)] << np.uint64(HASH_BITS)), line)
                n = np.bincount(line, minlength=len(row))
                at = np.arange(len(line)) - (np.cumsum(n) - n)[line]
                first = np.flatnonzero(np.concatenate(([True], word_line[1:] != word_line[:-1])))
                lengths = np.diff(np.append(first, len(words)))
                place = np.arange(len(words)) - np.repeat(first, lengths)
                whole = mixed(np.add.reduceat(words * powers_of_base(len(words))[0][place], first) + lengths.astype(np.uint64))
                lines = word_line[first]
                single = n[lines] == 1  # matches equal sets only
                whole[single] = mixed(runs[(np.cumsum(n) - n)[lines[single]]])
                prefix = (at < n[line] + (-n[line] * PERCENT // 100) + 1) & (n[line] > 1)
                run = np.concatenate((whole | np.uint64(1 << 63), runs[prefix])).view(np.int64)  # keys of all words are below 0
                at = np.concatenate((np.full(len(lines), WHOLE), at[prefix]))
                line = np.concatenate((lines, line[prefix]))
                rows = pa.array(row[line])
                columns = [pa.array(run), doc.take(rows), pa.array(number[line], pa.int32()), mark.take(rows), pa.array(n[line], pa.int32()), pa.array(at, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["run", *LINE, "n", "at"])

    return texts.select("doc", "mark", "text").mapInArrow(keys, KEYS)


def line_sets(texts: DataFrame) -> DataFrame:
    """Whole sets of runs (SETS) of the lines that ``numbers`` lists for each text."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, mark, wanted = batch.column(0), batch.column(1), batch.column(3)
            for data, row, number in text_groups(batch.column(2)):
                first = np.flatnonzero(number == 0)
                lines = np.sort(np.concatenate([at + np.array(wanted[row[at]].as_py(), np.int64) for at in first]))
                _, _, runs, line = line_runs(data)
                chosen = np.zeros(len(row), bool)
                chosen[lines] = True
                runs, line = distinct_runs(runs[chosen[line]], line[chosen[line]])
                offsets = np.searchsorted(line, np.append(lines, len(row))).astype(np.int32)
                rows = pa.array(row[lines])
                columns = [doc.take(rows), pa.array(number[lines], pa.int32()), mark.take(rows), pa.ListArray.from_arrays(offsets, runs.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=[*LINE, "runs"])

    return texts.select("doc", "mark", "text", "numbers").mapInArrow(sets, SETS)


def _with_earliest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every line that shares a run the earliest line with it; rows come sorted by run and line.

    Memory holds one batch; a group may span any number of batches.
    """
    names = ["run", *LINE, "n", "at"]
    head = None  # the first row of the last group so far
    alone = False  # and whether it is still without others, so not yet given out
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(columns[0]):
            continue
        if head is not None:
            columns = [np.concatenate(x) for x in zip(head, columns)]
        run = columns[0]
        begins = np.concatenate(([True], run[1:] != run[:-1]))
        heads = np.maximum.accumulate(np.where(begins, np.arange(len(run)), 0))
        given = np.zeros(len(run), bool)
        given[~begins] = True
        given[heads[~begins]] = True
        last = heads[-1]
        given_before = head is not None and not alone
        alone = not given[last] and not (last == 0 and given_before)
        if given_before:
            given[0] = False
        out = [c[given] for c in columns] + [c[heads[given]] for c in columns[1:]]
        head = [c[last : last + 1] for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=[*names, *OTHER, "n2", "at2"])


def _possible(n: str, at: str, m: str, place: str) -> Column:
    """Length and positional filters for two lines of n and m runs that share the one at these places."""
    room = F.least(F.col(n) - F.col(at), F.col(m) - F.col(place))
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & ((100 + PERCENT) * room >= PERCENT * (F.col(n) + F.col(m)))


def _matching(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """First lines of the pairs whose sets are similar enough."""
    one, two = sets.withColumnRenamed("runs", "x"), sets.toDF(*OTHER, "y")
    both = pairs.join(one, LINE).join(two, OTHER)
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared)).select(*LINE).distinct()


def numbers_of(lines: DataFrame) -> DataFrame:
    """Lines (LINE) as one row for each text, marked for broadcast if they are few."""
    grouped = saved(lines.groupBy("doc", "mark").agg(F.collect_set("number").alias("numbers")))
    texts, count = grouped.agg(F.count(F.lit(1)), F.sum(F.size("numbers"))).first()
    return small_enough(grouped, 40 + 4 * (count or 0) // max(1, texts))


def repeated_lines(texts: DataFrame) -> DataFrame:
    """Lines (LINE) of texts (doc, mark, text) that match a line of a smaller id, or an earlier line of their document."""
    keys = line_keys(texts, run_ranks(texts))
    later = F.struct(*LINE) > F.struct(*OTHER)
    shared = written(keys.repartition("run").sortWithinPartitions("run", *LINE).mapInArrow(_with_earliest, GROUPED).where(later), "shared-runs")
    copies = saved(shared.where(F.col("at") == WHOLE).select(*LINE).distinct())
    near = shared.where(F.col("at") != WHOLE).join(small_enough(copies, 40), LINE, "left_anti")

    def matching(pairs: DataFrame) -> DataFrame:
        """First lines of the possible pairs whose whole sets, taken from their documents again, are similar enough."""
        pairs = saved(pairs.where(_possible("n", "at", "n2", "at2")).select(*LINE, *OTHER).distinct())
        wanted = numbers_of(pairs.select(*LINE).unionByName(pairs.select(*OTHER).toDF(*LINE)))
        sets = written(line_sets(texts.join(wanted, ["doc", "mark"])).dropDuplicates(LINE), "line-sets")
        return saved(_matching(pairs, sets))

    settled = matching(near)
    # Lines that their earliest neighbours do not match meet the others; the earliest has met all of its group.
    own = near.select("run", *LINE, "n", "at")
    met = own.join(small_enough(settled, 40), LINE, "left_anti").join(own.toDF("run", *OTHER, "n2", "at2"), "run").where(later)
    return copies.unionByName(settled).unionByName(matching(met))


def without_repeated_lines(docs: DataFrame, removed_column: str | None = None) -> DataFrame:
    """Documents (doc_id, text) without the lines that repeat an earlier one; every row and column stays.

    Lines are in order of doc_id and then of their number, so the first of
    matching lines stays. Lines of fewer than five words are removed if they
    repeat all words of an earlier one; lines without words stay. A document with a null id is left as it
    is; rows that repeat an id and text count as one document and stay
    alike. ``n_chars``, if there, is counted anew. ``removed_column`` adds the
    number of lines removed.
    """
    doc, mark, gone_mark, numbers = (free_name(docs, c) for c in ("doc", "mark", "gone_mark", "numbers"))
    text = F.xxhash64("text")
    several = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias(doc)).agg(F.min(text).alias("least"), F.max(text).alias("most"))
    several = small_enough(saved(several.where("least != most").select(doc)), 40)
    marked = docs.join(several, F.col("doc_id") == F.col(doc), "left")
    marked = marked.withColumn(mark, F.when(F.col(doc).isNotNull(), text).otherwise(F.lit(0).cast("long"))).drop(doc)
    texts = marked.where("doc_id is not null").select(F.col("doc_id").alias("doc"), F.col(mark).alias("mark"), "text")
    gone = numbers_of(repeated_lines(texts)).toDF(doc, gone_mark, numbers)
    rows = marked.join(gone, (F.col("doc_id") == F.col(doc)) & (F.col(mark) == F.col(gone_mark)), "left")
    if removed_column:
        rows = rows.withColumn(removed_column, F.coalesce(F.size(numbers), F.lit(0)).cast("long"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains(numbers, number)), "\n")
    rows = rows.withColumn("text", F.when(F.col(numbers).isNull(), F.col("text")).otherwise(kept)).drop(doc, mark, gone_mark, numbers)
    return rows.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else rows
