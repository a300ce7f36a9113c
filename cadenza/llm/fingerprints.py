"""Document fingerprints from content-defined chunks.

A gear hash over the last 16 bytes decides where a text is cut, so the same
passage is cut alike wherever it stands and an edit changes only the chunks
around it. Cutting is normalised: before the target size a cut needs a rarer
hash than after it, which keeps sizes close together. A fingerprint is the
set of chunk digests with their lengths; the share of a text's length whose
digests another fingerprint also has measures how much of it the other text
contains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST, TARGET, MOST = 16, 64, 256
#: Of 65,536 hash values, those that cut before and after the target size.
RARE, COMMON = 1 << 9, 1 << 11
#: Hexadecimal digits of a chunk's digest and of its length.
DIGEST, LENGTH = 12, 3
GEAR = np.random.default_rng(2024).integers(1, 1 << 16, 256, dtype=np.uint16)
LOWEST_ID = -(1 << 63)
COMPARED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_text", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """For every byte, the sum of the last 16 bytes' gear values, each shifted by its distance (mod 2**16)."""
    value = GEAR[data]
    for reach in (1, 2, 4, 8):
        value[reach:] += value[:-reach] << reach
    return value


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where each chunk ends."""
    value = gear_hash(data)
    places = np.flatnonzero(value < COMMON)
    ends: list[int] = []
    start = 0
    for place, rare in zip((places + 1).tolist(), (value[places] < RARE).tolist()):
        while place - start > MOST:
            start += MOST
            ends.append(start)
        size = place - start
        if size >= LEAST and (rare or size >= TARGET):
            start = place
            ends.append(start)
    while len(data) - start > MOST:
        start += MOST
        ends.append(start)
    if start < len(data):
        ends.append(len(data))
    return ends


def chunk_set(text: str) -> dict[str, int]:
    """Length of each distinct chunk by its digest, in text order."""
    data = text.encode()
    found: dict[str, int] = {}
    start = 0
    for end in chunk_ends(np.frombuffer(data, np.uint8)):
        found[xxhash.xxh3_64_hexdigest(data[start:end])[:DIGEST]] = end - start
        start = end
    return found


def written(chunks: dict[str, int]) -> str:
    """A fingerprint as text: digest and length of every chunk, at fixed widths."""
    return "".join(f"{digest}{length:03x}" for digest, length in chunks.items())


def containment(chunks: dict[str, int], other: dict[str, int]) -> float:
    """Share of the first text's length whose chunks the other has too; two empty texts contain each other."""
    if chunks == other:
        return 1.0
    total = sum(chunks.values())
    return sum(n for digest, n in chunks.items() if digest in other) / total if total else 0.0


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; a null text counts as empty and has an empty one."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([written(chunk_set(t or "")) for t in texts.to_pylist()], pa.string())

    return of(text)


def with_next_block(docs: DataFrame, blocks: int) -> DataFrame:
    """Deal documents (doc_id, text) into blocks of neighbouring ids, so that each finds its successor in its block.

    Adds ``block`` and ``guest``: the first document of every block also
    visits the block before, and the very first the last one. Only the
    blocks' borders pass through the driver.
    """
    key = F.coalesce("doc_id", F.lit(LOWEST_ID))
    docs = docs.withColumn("doc_id", key)
    borders = docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    cuts = np.unique(np.array(borders, float))

    @F.arrow_udf("int")
    def block_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False).astype(float), side="right"), pa.int32())

    firsts = sorted((r.block, r.first) for r in docs.select("doc_id").withColumn("block", block_of("doc_id")).groupBy("block").agg(F.min("doc_id").alias("first")).collect())
    host = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    visits = F.lit(None).cast("int")
    if host:
        visits = F.element_at(F.create_map(*(F.lit(x) for pair in host.items() for x in pair)), F.col("doc_id"))
        visits = F.when(F.col("doc_id").isin(*host), visits)
    own = F.struct(F.col("block"), F.lit(False).alias("guest"))
    guest = F.struct(visits.alias("block"), F.lit(True).alias("guest"))
    places = F.when(visits.isNotNull(), F.array(own, guest)).otherwise(F.array(own))
    return docs.withColumn("block", block_of("doc_id")).withColumn("place", F.explode(places)).select("doc_id", "text", "place.block", "place.guest")


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprint every document and its edited text, and compare it with that and with the next document.

    The next document is the one with the next higher doc_id; the last is
    followed by the first, and equal ids follow each other by their texts. A
    null id sorts first and is returned as null; a null text is empty.
    Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited and near_next; other columns are not read. An empty table
    gives no rows.
    """
    blocks = blocks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = with_next_block(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), blocks)
    schema = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the block, id, text and chunks of the document whose successor comes next

        def row(doc: tuple, following: str, chunks: dict[str, int]) -> tuple:
            _, doc_id, text, own = doc
            changed = edited(text, following)
            other = chunk_set(changed)
            return (None if doc_id == LOWEST_ID else doc_id, len(text), changed, written(own), written(other), containment(own, other), containment(own, chunks))

        for batch in batches:
            out = []
            for doc_id, text, block, guest in zip(*(c.to_pylist() for c in batch.columns)):
                chunks = chunk_set(text)
                if before is not None and before[0] == block:
                    out.append(row(before, text, chunks))
                before = None if guest else (block, doc_id, text, chunks)
            columns = zip(*out) if out else [[]] * len(COMPARED)
            yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, COMPARED)], schema=COMPARED)

    ordered = dealt.repartition(blocks, "block").sortWithinPartitions("block", "guest", "doc_id", "text")
    return ordered.mapInArrow(compare, schema)
