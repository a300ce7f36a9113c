"""Finding secrets in texts: known forms and strings that look random.

Known forms are assignments to names such as ``password``, cloud access keys
and long hexadecimal strings. Other keys show as strings whose characters
are spread as evenly as random ones: a window slides over every candidate,
keeping the Shannon entropy of its characters by updating the counts of the
one that enters and the one that leaves. Each character class has its own
threshold. An allow list suppresses strings known to be harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_NAMES = ("passw", "secret", "token", "key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"[0-9a-f]{32,}")
LONG_STRING = re.compile(r"[^\x20\x09-\x0D]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "entropy")
#: What stands in place of a secret.
MARK = "[SECRET]"

WINDOW = 20
#: Least entropy of a window in bits for each character; random strings of each class lie above it.
HEX_BITS, BASE64_BITS = 3.0, 3.8
#: Harmless whole strings: words joined by signs, and sample keys from documentation.
ALLOWED = (r"[A-Za-z]*(?:[/_=+-]+[A-Za-z]+)*[/_=+-]*", r".*(?i:example|sample|placeholder).*")

Span = tuple[int, int, int]  # start, place in KINDS, end


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Shannon entropy, in bits a character, of each window of a string at least that long."""
    part = [0.0] + [n / window * log2(window / n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = 0.0
    for i, letter in enumerate(text):
        n = counts.get(letter, 0)
        total += part[n + 1] - part[n]
        counts[letter] = n + 1
        if i >= window - 1:
            yield total
            gone = text[i - window + 1]
            n = counts[gone]
            total += part[n - 1] - part[n]
            counts[gone] = n - 1


def looks_random(text: str) -> bool:
    """Whether a window of the string reaches the entropy of its character class; a class must mix digits and letters."""
    if not re.search(r"[0-9]", text) or not re.search(r"[A-Za-z]", text):
        return False
    least = HEX_BITS if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text) else BASE64_BITS
    return max(window_entropies(text, WINDOW)) >= least


def secret_spans(text: str, allowed: re.Pattern) -> list[Span]:
    """Spans of every secret in order of start, then kind. Entropy adds only spans that touch no known form."""
    spans: list[Span] = []
    if any(name in text.lower() for name in ASSIGNED_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    known = None
    for part in LONG_STRING.finditer(text):
        word, at = part[0], part.start()
        if "AKIA" in word:
            spans += [(at + m.start(), 1, at + m.end()) for m in ACCESS_KEY.finditer(word) if len(m[0]) >= 16]
        if len(word) >= 32:
            spans += [(at + m.start(), 2, at + m.end()) for m in HEX_STRING.finditer(word)]
        if len(word) >= WINDOW and not word.isalpha():
            for m in CANDIDATE.finditer(word):
                if not allowed.fullmatch(m[0]) and looks_random(m[0]):
                    known = known or []
                    known.append((at + m.start(), 3, at + m.end()))
    if known:
        spans += [x for x in known if not any(a < x[2] and x[0] < b for a, _, b in spans)]
    return sorted(spans)


def find_secrets(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Spans of a text's secrets as ``kind:start:end``, comma-joined by start and then kind.

    Positions count code points and the end is exclusive. Kinds: assign,
    access, hex and entropy. A null or empty text has none (an empty string).
    """
    harmless = re.compile("|".join(allowed))

    @F.arrow_udf("string")
    def found(texts: pa.Array) -> pa.Array:
        spans = (secret_spans(t, harmless) if t else () for t in texts.to_pylist())
        return pa.array([",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in x) for x in spans], pa.string())

    return found.asNondeterministic()(text)  # one run serves every column that uses the spans


def masked(text: str, spans: Iterable[tuple[int, int]], mark: str) -> str:
    """The text with every span (start, end), in order of start, replaced; overlapping spans become one mark."""
    pieces, done = [], 0
    for start, end in spans:
        if start >= done:
            pieces += [text[done:start], mark]
        done = max(done, end)
    return "".join(pieces) + text[done:]


def redact(text: Column, spans: Column, mark: str = MARK) -> Column:
    """The text with every span of ``find_secrets`` replaced; overlapping spans become one mark. Null stays null."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, listed in zip(texts.to_pylist(), found.to_pylist()):
            if t and listed:
                t = masked(t, sorted(tuple(map(int, s.split(":")[1:])) for s in listed.split(",")), mark)
            out.append(t)
        return pa.array(out, pa.string())

    return F.when(spans == "", text).otherwise(redacted(text, spans))


def mask_secrets(text: Column, allowed: Sequence[str] = ALLOWED, mark: str = MARK) -> Column:
    """The text with its secrets replaced, as ``redact`` does with the spans of ``find_secrets``, but in one pass.

    Texts go to Python once, so a task needs one worker instead of two.
    """
    harmless = re.compile("|".join(allowed))

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([t and masked(t, ((start, end) for start, _, end in secret_spans(t, harmless)), mark) for t in texts.to_pylist()], pa.string())

    return cleaned.asNondeterministic()(text)  # one run serves the text and its length


def without_secrets(docs: DataFrame) -> DataFrame:
    """Documents with the secrets in ``text`` replaced; every row and column stays, and ``n_chars`` is counted anew."""
    clean = docs.withColumn("text", mask_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean
