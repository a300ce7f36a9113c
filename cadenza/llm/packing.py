"""Packing tokenised examples into training sequences.

Examples are vectors: tokens, segments (one for each example in a sequence)
and tokens that bear loss. A sequence has a limit for each. The next example
placed is the one whose vector has the largest dot product with what is left
of the limits, each counted as a share of its limit, among those that fit:
this fills the dimensions evenly instead of running out of one early.

Every task packs its own documents, so nothing is shuffled and a lost task
only repeats its own partition. Memory holds one Arrow batch and less than
one sequence of leftovers.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.bpe import WordEncoder

#: Id after the last token of every document.
END_ID = 1
MAX_TOKENS = 2048
MAX_SEGMENTS = 512

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


class Packer:
    """Places examples (tokens, loss tokens) into sequences under three limits.

    With ``cut`` an example may be divided: what no example fits is then
    filled with the start of one. That suits documents, where every token
    bears loss; instruction examples stay whole.
    """

    def __init__(self, tokens: int, segments: int, loss_tokens: int, cut: bool):
        self.limits = np.array([tokens, segments, loss_tokens], float)
        self.cut = cut

    def sequence(self, tokens: np.ndarray, loss: np.ndarray, alive: np.ndarray, room: int) -> list[tuple[int, int]]:
        """Fill one sequence of ``room`` tokens from the examples alive: (example, tokens taken), in order.

        ``tokens``, ``loss`` and ``alive`` are updated: a divided example stays alive with its rest.
        """
        left = np.array([room, self.limits[1], self.limits[2]])
        taken: list[tuple[int, int]] = []
        while left[0] > 0 and left[1] > 0:
            weight = left / self.limits**2
            fits = alive & (tokens <= left[0]) & (loss <= left[2])
            value = tokens * weight[0] + weight[1] + loss * weight[2]
            best = int(np.argmax(np.where(fits, value, -1.0)))
            if fits[best]:
                amount, lossy = int(tokens[best]), int(loss[best])
                alive[best] = False
            elif self.cut and alive.any() and left[2] > 0:
                best = int(np.argmax(np.where(alive, value, -1.0)))
                amount = lossy = int(min(left[0], left[2], tokens[best]))
                tokens[best] -= amount
                loss[best] -= amount
            else:
                break
            taken.append((best, amount))
            left -= (amount, 1, lossy)
        return taken


def pack_examples(tokens: Iterable[int], loss: Iterable[int], max_tokens: int, max_segments: int, max_loss: int) -> list[list[int]]:
    """Pack whole examples: the members of each sequence. One that exceeds a limit by itself gets its own sequence."""
    size, lossy = np.array(list(tokens), np.int64), np.array(list(loss), np.int64)
    alive = (size <= max_tokens) & (lossy <= max_loss)
    out = [[int(i)] for i in np.flatnonzero(~alive)]
    packer = Packer(max_tokens, max_segments, max_loss, cut=False)
    while alive.any():
        out.append([i for i, _ in packer.sequence(size, lossy, alive, max_tokens)])
    return out


class LibraryEncoder(WordEncoder):
    """Encodes texts with the library's own merging of each distinct word."""

    def _learn_merges(self, merges: list) -> None:
        """The library knows them."""

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        tokenize = self.library.model.tokenize
        return {word: array("I", [token.id for token in tokenize(word)]).tobytes() for word in set(words)}


@lru_cache(maxsize=2)
def _library(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def document_ids(texts: list[str], tokenizer: str) -> list[np.ndarray]:
    """Ids of each text by the tokenizers library, and END_ID."""
    return [np.append(ids, END_ID).astype(np.uint32) for ids in _library(tokenizer).encode_texts(texts)]


def _pack_batches(batches: Iterable[pa.RecordBatch], to_ids: Callable[[list[str]], list[np.ndarray]], packer: Packer) -> Iterator[pa.RecordBatch]:
    """Pieces of one task's documents; see ``pack_documents``."""
    room = int(packer.limits[0])
    next_id = TaskContext.get().partitionId() << 33
    rest: list[tuple[int | None, int, np.ndarray, int]] = []  # document, start of what is left, its ids, all its tokens

    def rows(items: list, rooms: Callable[[int], int]) -> pa.RecordBatch:
        """Pack while ``rooms`` gives the next sequence a length, from the tokens left."""
        nonlocal next_id
        out: list[tuple] = []
        begin = [0] * len(items)
        size = np.array([len(x[2]) for x in items], np.int64)
        alive = size > 0
        total = int(size.sum())
        loss = size.copy()

        def put(i: int, amount: int, offset: int) -> None:
            doc, start, ids, tokens = items[i]
            out.append((doc, start + begin[i], amount, ids[begin[i] : begin[i] + amount].tobytes(), tokens, next_id, offset))
            begin[i] += amount

        for i in np.flatnonzero(size >= room) if packer.cut and packer.limits[2] >= room else ():
            while size[i] >= room:  # a full sequence needs no choice
                put(int(i), room, 0)
                next_id += 1
                size[i] -= room
                loss[i] -= room
                total -= room
            alive[i] = size[i] > 0
        while (length := rooms(total)) > 0:
            offset = 0
            for i, amount in packer.sequence(size, loss, alive, length):
                put(i, amount, offset)
                offset += amount
            total -= offset
            next_id += 1
        rest[:] = [(x[0], x[1] + b, x[2][b:], x[3]) for x, b in zip(items, begin) if b < len(x[2])]
        columns = zip(*out) if out else [[]] * len(PIECES)
        return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, PIECES)], schema=PIECES)

    for batch in batches:
        ids = to_ids([t or "" for t in batch.column(1).to_pylist()])
        items = [*rest, *((doc, 0, x, len(x)) for doc, x in zip(batch.column(0).to_pylist(), ids))]
        yield rows(items, lambda total: room if total >= room else 0)
    # What is left of the task takes sequences that are powers of two long, which need no padding.
    while rest:
        yield rows(list(rest), lambda total: min(room, 1 << (total.bit_length() - 1)) if total else 0)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_tokens: int = MAX_TOKENS,
    max_segments: int = MAX_SEGMENTS,
    max_loss_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Pack every document's tokens, each in exactly one piece, into sequences of at most ``max_tokens``.

    Returns one row per piece: doc_id, start (the document's tokens before
    it), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset (place in the sequence, without gaps). Every document ends
    with END_ID; a null or empty text is that id alone. All tokens bear loss.
    Repeated rows are packed as often as they occur. Other columns are not
    read. An empty table gives no pieces.
    """
    packer = Packer(max_tokens, max_segments, max_loss_tokens, cut=True)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pack_batches(batches, lambda texts: document_ids(texts, tokenizer), packer)
        _library.cache_clear()  # the worker may go on with other jobs

    columns = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return columns.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
