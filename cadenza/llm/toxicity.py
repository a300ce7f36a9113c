"""Scoring documents for toxicity from a lexicon, its misspellings and their context.

The lexicon is learnt from labelled documents: words, and beginnings of
inflected words, that stand in many different contexts of toxic documents
and hardly in others. Its terms form a trie. A Levenshtein automaton runs
against the trie, so that one pass over a word finds terms at most one edit
away; the states reached are remembered, which turns the pair into a table.
A match counts as quoted when the words around it are in quotation marks,
and a logistic regression weighs direct, misspelled and quoted matches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.shingles import each_text
from cadenza.llm.sources import free_name, saved

#: Most labelled documents of each class that a model learns from, chosen by a hash of their ids.
SAMPLE_OF_CLASS = 6000
SHORTEST_STEM, LONGEST_STEM = 4, 8
#: A term stands in at least so many contexts, this share of all toxic contexts' documents, and mostly in toxic ones.
LEAST_CONTEXTS, LEAST_SHARE, LEAST_PRECISION = 4, 0.01, 0.97
MOST_TERMS = 500
#: A longer term with this share of a stem's contexts stands for it.
SAME_TERM = 0.8
#: Shorter terms must match exactly.
SHORTEST_MISSPELLED = 5
CONTEXT_WORDS = 8
#: Workers outlive their tasks, so what they remember has to stay small.
CACHED_WORDS = 100_000
OPENING, CLOSING = "\"“„«‹‘'", "\"”“»›’'"
LETTERS = re.compile(r"[^\W\d_]+")
EXACT, MISSPELLED = 1, 2
#: Keys beside the letters in nodes and states.
WORD, STEM, NODES = "word", "stem", "nodes"


@dataclass
class ToxicityModel:
    """Terms (a stem ends in ``*``) and the weights of the bias, direct, misspelled and quoted matches."""

    terms: list[str]
    weights: list[float]
    root: dict = field(default_factory=dict, repr=False)
    states: dict = field(default_factory=dict, repr=False)
    start: dict | None = field(default=None, repr=False)
    kinds: dict = field(default_factory=dict, repr=False)

    def _state(self, reached: dict[int, tuple[dict, int]]) -> dict:
        """The automaton's state for a set of trie nodes with their edits so far; it maps letters to later states."""
        for node, edits in list(reached.values()):
            if not edits:  # the term may have a letter that the word leaves out
                for letter, below in node.items():
                    if len(letter) == 1:
                        reached.setdefault(id(below), (below, 1))
        key = frozenset((name, edits) for name, (_, edits) in reached.items())
        if key not in self.states:
            nodes = list(reached.values())
            exact = any(STEM in node and not edits for node, edits in nodes)
            ends = [edits for node, edits in nodes if node.get(WORD, 0) >= (SHORTEST_MISSPELLED if edits else 1)]
            self.states[key] = {NODES: nodes, STEM: exact, WORD: min(ends, default=2)}
        return self.states[key]

    def _move(self, state: dict, letter: str) -> dict:
        """The state after one more letter of the word."""
        reached: dict[int, tuple[dict, int]] = {}

        def reach(node: dict, edits: int) -> None:
            if edits <= 1 and reached.get(id(node), (node, 2))[1] > edits:
                reached[id(node)] = (node, edits)

        for node, edits in state[NODES]:
            for other, below in node.items():
                if len(other) == 1:
                    reach(below, edits + (other != letter))
            reach(node, edits + 1)
        return self._state(reached)

    def kind_of(self, word: str) -> int:
        """EXACT, MISSPELLED or 0 for a word in lower case. A stem matches exactly, whatever follows it."""
        if self.start is None:
            for term in self.terms:
                node = self.root
                for letter in term.rstrip("*"):
                    node = node.setdefault(letter, {})
                node[STEM if term.endswith("*") else WORD] = len(term)
            self.start = self._state({id(self.root): (self.root, 0)})
        state = self.start
        for letter in word:
            try:
                state = state[letter]
            except KeyError:
                state[letter] = after = self._move(state, letter)
                state = after
            if state[STEM]:
                return EXACT
            if not state[NODES]:
                return 0
        return (EXACT, MISSPELLED, 0)[state[WORD]]

    def _chunk_kind(self, chunk: str) -> int:
        """The kind of the chunk's best match: its runs of letters, and from the first to the last with what is between."""
        chunk = chunk.lower()
        runs = [m.span() for m in LETTERS.finditer(chunk)]
        if len(runs) > 1:  # a digit or sign may stand for a letter
            runs.append((runs[0][0], runs[-1][1]))
        found = [self.kind_of(chunk[start:end]) for start, end in runs]
        return EXACT if EXACT in found else max(found, default=0)

    def matches(self, text: str) -> tuple[int, int, int]:
        """How many words match directly, misspelled, and inside quotation marks."""
        chunks = text.split()
        kinds = self.kinds
        if len(kinds) > CACHED_WORDS:
            kinds.clear()
        for chunk in set(chunks):
            if chunk not in kinds:
                kinds[chunk] = self._chunk_kind(chunk)
        counts = [0, 0, 0]
        for i, kind in enumerate(map(kinds.__getitem__, chunks)):
            if kind:
                counts[2 if quoted(chunks, i) else kind - 1] += 1
        return tuple(counts)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability of the toxic label for rows of match counts."""
        x = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.weights), -30, 30)))


def quoted(chunks: list[str], i: int) -> bool:
    """Whether the nearest quotation mark before word i opens a quotation that closes within the window after it."""
    for before in range(i, max(-1, i - CONTEXT_WORDS), -1):
        if before < i and chunks[before].rstrip(".,;:!?")[-1:] in CLOSING:
            return False
        if chunks[before][0] in OPENING:
            return any(c.rstrip(".,;:!?")[-1:] in CLOSING for c in chunks[i : i + CONTEXT_WORDS] if c.rstrip(".,;:!?"))
    return False


def choose_terms(examples: DataFrame) -> list[str]:
    """Words and stems typical of toxic examples (text, toxic).

    Counted are distinct preceding words, not uses: copies of one document
    repeat a word in one context, an insult comes in many.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "")
    pairs = (
        examples.select("toxic", words.alias("words"))
        .where(F.size("words") > 1)
        .select("toxic", F.explode(F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("a"), F.slice("words", 2, F.size("words") - 1).alias("b"))).alias("p"))
        .groupBy("p.a", "p.b")
        .agg(F.max("toxic").alias("bad"), F.min("toxic").alias("all_bad"))
    )
    counts = pairs.groupBy(F.col("b").alias("word")).agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("all_bad")).alias("good"))
    lengths = F.sequence(F.lit(SHORTEST_STEM), F.least(F.length("word"), F.lit(LONGEST_STEM)))
    stems = F.when(F.length("word") >= SHORTEST_STEM, F.transform(lengths, lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*"))))
    terms = counts.select(F.explode(F.concat(F.array("word"), F.coalesce(stems, F.array().cast("array<string>")))).alias("term"), "bad", "good")
    totals = examples.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_bad, n_good = totals[0] or 0, totals[1] or 0
    if not n_bad or not n_good:
        return []
    rate = F.col("bad") / n_bad
    found = (
        terms.groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where(F.col("bad") >= max(LEAST_CONTEXTS, LEAST_SHARE * n_bad))
        .where(rate / (rate + F.col("good") / n_good) >= LEAST_PRECISION)
        .orderBy(F.desc("bad"), "term")
        .limit(MOST_TERMS)
        .collect()
    )
    return simplest_terms({r.term: r.bad for r in found})


def simplest_terms(contexts: dict[str, int]) -> list[str]:
    """Drop stems that one longer term explains, and stems that a shorter one covers.

    Words stay beside their stem, which matches exactly only: their
    misspellings are found by the whole word.
    """

    def covers(stem: str, term: str) -> bool:
        return stem.endswith("*") and stem != term and term.startswith(stem[:-1])

    kept = [t for t, n in contexts.items() if not any(covers(t, other) and m >= SAME_TERM * n for other, m in contexts.items())]
    return sorted(t for t in kept if not (t.endswith("*") and any(covers(stem, t) and not covers(t, stem) for stem in kept)))


def fit_weights(counts: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic regression by Newton's method, with a small penalty; matches never lower a score."""
    x = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
    w = np.zeros(x.shape[1])
    penalty = np.array([0.0, 0.1, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty + 1e-6), x.T @ (toxic - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return [float(w[0]), *np.maximum(w[1:], 0.0).tolist()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_of_class: int = SAMPLE_OF_CLASS) -> ToxicityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic 0 or 1), at most ``sample_of_class`` of each label.

    Without examples of both labels the model scores every document alike, below one half.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_of_class) for k in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    examples = saved(docs.select("doc_id", "text").join(sample, "doc_id").where("text is not null").select("text", "toxic"))
    model = ToxicityModel(choose_terms(examples), [-3.0, 0.0, 0.0, 0.0])
    if model.terms:
        rows = examples.select(count_matches(F.col("text"), model).alias("n"), "toxic").collect()
        model.weights = fit_weights(np.array([tuple(r.n) for r in rows], float), np.array([r.toxic for r in rows], float))
    return model


def count_matches(text: Column, model: ToxicityModel) -> Column:
    """Direct, misspelled and quoted matches of a text; none in a null or empty text."""
    terms, weights = model.terms, model.weights
    workers: list[ToxicityModel] = []

    @F.arrow_udf("struct<direct:long,misspelled:long,quoted:long>")
    def counted(texts: pa.Array) -> pa.Array:
        if not workers:
            workers.append(ToxicityModel(terms, weights))
        rows = [workers[0].matches(text) for text in each_text(texts)]
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))]
        return pa.StructArray.from_arrays(columns, ["direct", "misspelled", "quoted"])

    return counted.asNondeterministic()(text)  # one run serves every column that uses it


def score_toxicity(docs: DataFrame, model: ToxicityModel, score_column: str = "toxicity") -> DataFrame:
    """Documents with their probability of being toxic; every row stays, and a null text scores like an empty one."""
    n = count_matches(F.col("text"), model)
    bias, *weights = model.weights
    matches = free_name(docs, "matches")
    counted = docs.withColumn(matches, n)
    value = F.lit(bias)
    for name, weight in zip(("direct", "misspelled", "quoted"), weights):
        value = value + F.log1p(F.col(matches)[name]) * weight
    return counted.withColumn(score_column, 1 / (1 + F.exp(-value))).drop(matches)
