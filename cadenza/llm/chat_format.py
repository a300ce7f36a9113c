"""Formatting conversations for training, with a mask of what the model is to learn.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings within roles and texts get a backslash after their first character
(one more, if some are there), so they mark nothing and can be restored.

Texts are put together by columns. The lengths of all segments of a batch
give their places in its output by one cumulative sum, and headers and
contents are then copied to these places in a single buffer that becomes the
Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEAD, MIDDLE, TAIL = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: The marks above and those of other common templates, without their first characters.
CONTROL = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|/?s>|/?INST\])"
LEARNT_ROLE = "assistant"
#: A conversation with more text than this is given in several parts.
PART_BYTES = 32 << 20
#: Bytes that are copied by one index array.
COPIED_AT_ONCE = 4 << 20
FORMATTED = "conv_id long, first_turn long, n_turns long, text string, loss array<struct<start:long,length:long>>"


def escaped(texts: pa.Array) -> pa.Array:
    """Texts without effective control strings."""
    return pc.replace_substring_regex(texts, r"([<\[])(\\*)" + CONTROL, r"\1\2\\\3")


def restored(text: str) -> str:
    """What ``escaped`` was given."""
    return re.sub(r"([<\[])\\(\\*)" + CONTROL, r"\1\2\3", text) if "\\" in text else text


def _copy_column(out: np.ndarray, at: np.ndarray, column: pa.Array) -> None:
    """Copy every text of a column to its place in the output."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + COPIED_AT_ONCE, "right")) - 1)
        first, last = offsets[begin], offsets[end]
        if end == begin + 1:
            out[at[begin] : at[begin] + last - first] = data[first:last]
        else:
            out[np.arange(first, last) + np.repeat(at[begin:end] - offsets[begin:end], np.diff(offsets[begin : end + 1]))] = data[first:last]
        begin = end


def joined_turns(role: pa.Array, text: pa.Array, begins: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The formatted text of every conversation and its loss mask; ``begins`` are the conversations' first turns."""
    learnt = pc.equal(role, LEARNT_ROLE).to_numpy(zero_copy_only=False)
    role, text = escaped(role), escaped(text)
    marks = [len(HEAD), len(MIDDLE), len(TAIL)]

    def ends(length) -> np.ndarray:
        """Where each turn's head, role, middle, text and tail end."""
        sizes = np.empty((len(role), 5), np.int64)
        sizes[:, ::2] = marks
        sizes[:, 1], sizes[:, 3] = length(role).to_numpy(), length(text).to_numpy()
        return np.cumsum(sizes.ravel()).reshape(-1, 5)

    placed = ends(pc.binary_length)
    buffer = pa.allocate_buffer(int(placed[-1, 4]))
    out = np.frombuffer(buffer, np.uint8)
    for mark, end in ((HEAD, placed[:, 0]), (MIDDLE, placed[:, 2]), (TAIL, placed[:, 4])):
        out[end[:, None] + np.arange(-len(mark), 0)] = np.frombuffer(mark.encode(), np.uint8)
    _copy_column(out, placed[:, 0], role)
    _copy_column(out, placed[:, 2], text)
    borders = np.append(placed[begins, 0] - len(HEAD), placed[-1, 4])
    texts = pa.StringArray.from_buffers(len(begins), pa.py_buffer(borders.astype(np.int32)), buffer)

    chars = ends(pc.utf8_length)
    base = np.repeat(chars[begins, 0] - len(HEAD), np.diff(np.append(begins, len(role))))
    spans = pa.StructArray.from_arrays([pa.array((chars[:, 2] - base)[learnt]), pa.array((chars[:, 3] - chars[:, 2])[learnt])], ["start", "length"])
    counts = np.concatenate(([0], np.cumsum(learnt)))
    return texts, pa.ListArray.from_arrays(pa.array(counts[np.append(begins, len(role))].astype(np.int32)), spans)


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns (conv_id, number from 1, role, text); a conversation may go on in the next batch."""

    def rows(table: pa.Table) -> pa.RecordBatch:
        conv, number, role, text = (c.combine_chunks() for c in table.columns)
        number = number.to_numpy()
        begins = np.flatnonzero(number == 1)
        if number[0] != 1:
            begins = np.append(0, begins)
        texts, loss = joined_turns(role, text, begins)
        turns = np.diff(np.append(begins, len(number)))
        columns = [conv.take(pa.array(begins)), pa.array(number[begins] - 1), pa.array(turns), texts, loss]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "first_turn", "n_turns", "text", "loss"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not len(table):
            continue
        last = np.flatnonzero(table.column(1).to_numpy() == 1)
        last = int(last[-1]) if len(last) else 0
        if table.slice(last).nbytes > PART_BYTES:
            last = len(table)
        if last:
            yield rows(table.slice(0, last))
        rest = table.slice(last)
    if rest is not None and len(rest):
        yield rows(rest)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Write every conversation (rows of conv_id, turn, role and text) as one text for training.

    Returns conv_id, n_turns, text and loss: the characters that the model
    learns, which are the assistant's texts without any mark. Turns are in
    order of turn, then role and text; repeated rows are repeated turns. A
    null role or text is empty, and rows without conv_id form one
    conversation. One of more than PART_BYTES comes in several rows, whose
    first_turn tells how many turns are before them. Other columns are not
    read. An empty table gives no rows.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("number"), "role", "text").mapInArrow(_formatted, FORMATTED)


def read_chat(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = [turn.removesuffix(TAIL).split(MIDDLE) for turn in text.split(HEAD)[1:]]
    return [(restored(role), restored(said)) for role, said in turns]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation whose parts follow each other."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    done: list[tuple] = []
    turns = learnt = None
    conv, n_turns, loss_chars, chars = None, 0, 0, 0

    def close() -> None:
        if turns is not None:
            done.append((conv, n_turns, turns.hexdigest(), loss_chars, learnt.hexdigest(), chars))

    def rows() -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * len(names)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        for row in batch.to_pylist():
            if row["first_turn"] == 0:
                close()
                conv, n_turns, loss_chars, chars = row["conv_id"], 0, 0, 0
                turns, learnt = hashlib.sha256(), hashlib.sha256()
            text = row["text"]
            said = read_chat(text)
            n_turns += len(said)
            turns.update("".join(f"{role}\n{words}\n" for role, words in said).encode())
            for span in row["loss"]:
                words = restored(text[span["start"] : span["start"] + span["length"]])
                loss_chars += len(words)
                learnt.update(words.encode())
            chars += len(text)
        yield rows()
    close()
    yield rows()


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations back from what ``format_chats`` returned, and describe them.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role and text, each
    followed by a line break), loss_chars and loss_sha256 (of all text under
    the loss mask, restored) and formatted_chars. The rows must come in the
    order in which ``format_chats`` gives them.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(_digests, schema)
