"""Byte-pair encoding of texts by walking a trie of their distinct words.

The words of a text encode independently, and a corpus repeats most of them,
so each task encodes only words it has not met yet. New words form a trie. A depth-first walk gives every
node its *last token*: the token that ends the encoding of the node's prefix.
For a merge table there is exactly one token that is a suffix of the prefix
and that stays apart from the last token of what precedes it, so a node needs
only its ancestors' states and a shared prefix is encoded once. A word's ids
follow by stepping back from its end, last token by last token.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
#: White space to Python's split() but not to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")
ASCII_SPACE = re.compile("[ \t-\r]+")
#: Printable ASCII and Latin-1 letters need no normalising but lower case; the vocabulary's split rule for them.
PLAIN = re.compile("[ \t-\r!-~À-ÖØ-öø-ÿ]*")
PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t-\ra-z0-9ß-öø-ÿ]+")
#: The vocabulary writes bytes without a printable Latin-1 character as letters from U+0100 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: Workers outlive their tasks, so what they remember has to stay small.
CACHED_CHUNKS = 30_000
CACHED_WORDS = 100_000
CACHED_PAIRS = 100_000
CHARS_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 500


class WordEncoder:
    """Encodes chunks with the merges, normaliser and splitter of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self._learn_merges(spec["model"]["merges"])

    def _learn_merges(self, merges: list) -> None:
        """What the walk of the trie needs to know of the merge table."""
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            a, b, whole = self.ids[left], self.ids[right], self.ids[left + right]
            self.merged[a, b] = rank
            self.parts.setdefault(whole, (a, b, rank))
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.openings = {t[:k] for t in self.ids for k in range(1, len(t.removesuffix(WORD_END)) + 1)}
        self.inner: dict[str, tuple] = {}
        self.final: dict[str, tuple] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols at one end of a token over time, each with the rank of the merge that absorbs it."""
        if (found := self.edges.get((token, side))) is None:
            found, absorbed = [], float("inf")
            symbol = token
            while True:
                found.append((symbol, absorbed))
                if symbol not in self.parts:
                    break
                left, right, absorbed = self.parts[symbol]
                symbol = right if side else left
            found.reverse()
            self.edges[token, side] = found
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border between two neighbouring tokens."""
        known = self.apart.get((left, right))
        if known is None:
            ends, starts = self._edge(left, 1), self._edge(right, 0)
            i = j = 0
            known = True
            while True:
                (a, a_until), (b, b_until) = ends[i], starts[j]
                rank = self.merged.get((a, b))
                # Equal merges apply from left to right: one inside the left token comes first.
                if rank is not None and rank < a_until and rank <= b_until:
                    known = False
                    break
                if a_until == b_until == float("inf"):
                    break
                if a_until <= b_until:
                    i += 1
                else:
                    j += 1
            if len(self.apart) >= CACHED_PAIRS:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def _step(self, state: str, letter: str, end: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """After one more letter: the longest suffix that opens a token, and the tokens that end here with their lengths."""
        text = state + letter
        tokens = tuple(
            (token, len(text) - at) for at in range(len(text)) if (token := self.ids.get(text[at:] + end)) is not None
        )
        while text not in self.openings:
            text = text[1:]
        return text, tokens

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each distinct word (already in the vocabulary's byte letters), as 32-bit integers one after the other.

        Sorted, the words visit the nodes of their trie depth first. The
        lists hold the states on the path from the root to the current node,
        so what a word shares with the one before it is already there.
        """
        out: dict[str, bytes] = {}
        inner, final, apart = self.inner, self.final, self.apart
        for cache in (inner, final):
            if len(cache) > CACHED_PAIRS:
                cache.clear()
        last, size, states = [-1], [0], [""]
        before = ""
        for word in sorted(words):
            most = min(len(word), len(before)) - 1
            depth = 0
            while depth < most and word[depth] == before[depth]:
                depth += 1
            del last[depth + 1 :], size[depth + 1 :], states[depth + 1 :]
            state = states[depth]
            for letter in word[depth:-1]:
                try:
                    state, tokens = inner[state + letter]
                except KeyError:
                    inner[state + letter] = step = self._step(state, letter, "")
                    state, tokens = step
                depth += 1
                for token, length in tokens:
                    if length == depth or apart.get(pair := (last[depth - length], token)) or pair not in apart and self.stay_apart(*pair):
                        break
                last.append(token)
                size.append(length)
                states.append(state)
            if (step := final.get(state + word[-1])) is None:
                step = final[state + word[-1]] = self._step(state, word[-1], WORD_END)
            depth += 1
            for token, length in step[1]:
                if length == depth or self.stay_apart(last[depth - length], token):
                    break
            found = [token]
            depth -= length
            while depth:
                found.append(last[depth])
                depth -= size[depth]
            found.reverse()
            out[word] = array("i", found).tobytes()
            before = word
        return out

    def plain_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of every given word of plain texts; ones met before come from the bounded cache."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        letters = {w: w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_LETTERS) for w in words if w not in self.words}
        found = self.encode_words(letters.values())
        self.words.update((w, found[spelt]) for w, spelt in letters.items())
        return self.words

    def split_chunk(self, chunk: str) -> list[str]:
        """Words of a chunk without special tokens, in byte letters."""
        normal = self.library.normalizer.normalize_str(chunk)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def encode_chunks(self, chunks: set[str]) -> dict[str, bytes]:
        """Ids of every given piece between white space, with any characters; see ``plain_words``."""
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        new = [chunk for chunk in chunks if chunk not in self.chunks]
        pieces: dict[str, list[str]] = {}
        for chunk in new:
            if "<|" in chunk and self.special_split:
                parts = [p for p in self.special_split.split(chunk) if p]
                pieces[chunk] = [w for p in parts for w in ([p] if p in self.special else self.split_chunk(p))]
            else:
                pieces[chunk] = self.split_chunk(chunk)
        words = self.encode_words({w for found in pieces.values() for w in found if w not in self.special})
        words |= {token: array("i", [i]).tobytes() for token, i in self.special.items()}
        for chunk, found in pieces.items():
            self.chunks[chunk] = b"".join(map(words.__getitem__, found))
        return self.chunks

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        out: list[np.ndarray] = []
        begin = 0
        while begin < len(texts):
            end, chars = begin, 0
            while end < len(texts) and (end == begin or chars < CHARS_AT_ONCE):
                chars += len(texts[end])
                end += 1
            part = texts[begin:end]
            plain = [PLAIN.fullmatch(t) is not None and "<|" not in t for t in part]
            split = [PLAIN_WORDS.findall(t.lower()) if p else pieces(t) for t, p in zip(part, plain)]
            words = self.plain_words(set(chain.from_iterable(s for s, p in zip(split, plain) if p)))
            chunks = self.encode_chunks(set(chain.from_iterable(s for s, p in zip(split, plain) if not p)))
            for keys, p in zip(split, plain):
                known = words if p else chunks
                out.append(np.frombuffer(b"".join(map(known.__getitem__, keys)), np.int32))
            begin = end
        return out


def pieces(text: str) -> list[str]:
    """What stands between the white space of a text."""
    return [c for c in ASCII_SPACE.split(text) if c] if SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def token_texts(path: str) -> list[str]:
    """The text of every id of a tokenizer file, loaded once per worker."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    texts = [""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        texts[i] = token
    return texts


def text_of(ids: Iterable[int], tokenizer: str) -> str:
    """Tokens joined by a space: the vocabulary has no decoding rules of its own."""
    return " ".join(map(token_texts(tokenizer).__getitem__, ids))


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    """Arrow lists of ids, one per row."""
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(x) for x in ids], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids) if ids else np.zeros(0, np.int32))


def encode(text: Column, tokenizer: str) -> Column:
    """Ids of a text as array<int>; a null or empty text has none. ``tokenizer`` is a file every worker can read."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return id_lists(word_encoder(tokenizer).encode_texts([t or "" for t in texts.to_pylist()]))

    return encoded.asNondeterministic()(text)  # one run serves every column that uses the ids


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of an array of ids; null ids decode to an empty text."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([text_of(r.values.to_numpy(zero_copy_only=False).tolist(), tokenizer) if r.is_valid else "" for r in rows], pa.string())

    return decoded(ids)


def round_trip(text: Column, tokenizer: str) -> Column:
    """Encode a text and decode it again, keeping only n_tokens and the digests ids_sha256 and decoded_sha256.

    The first digest is that of the decimal ids, joined by a space. Ids
    never leave the worker, and only ROWS_AT_ONCE texts have theirs in memory.
    A null text is an empty one.
    """

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def described(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer)
        rows = []
        for begin in range(0, len(texts), ROWS_AT_ONCE):
            for ids in encoder.encode_texts([t or "" for t in texts.slice(begin, ROWS_AT_ONCE).to_pylist()]):
                ids = ids.tolist()
                spoken = (" ".join(map(str, ids)), text_of(ids, tokenizer))
                rows.append((len(ids), *(hashlib.sha256(s.encode()).hexdigest() for s in spoken)))
        columns = list(zip(*rows)) or [[]] * 3
        types = [pa.int64(), pa.string(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return described.asNondeterministic()(text)  # one run serves all three
