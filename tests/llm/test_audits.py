"""Audits of filters and sources against plain versions, on small texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from cadenza.llm import filter_audit, source_audit, word_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, words int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    letters = ["river", "Stone,", "été-x", "RUN", "run's", "x1y", "ÀB", "日本", "#tag", "a|b", "\x1c", "ſ", "K"]
    texts = [" ".join(rng.choice(letters[: rng.randrange(2, 14)]) + rng.choice(["", "", str(rng.randrange(90))]) for _ in range(rng.randrange(140))) for _ in range(160)]
    texts += [None, "", " \n\t ", "one\x0btwo\x0cthree", texts[3], texts[3], texts[4], "word " * 5000]
    groups = [("en", "web"), ("en", "web"), ("en", "Mail"), ("en", None), ("fr", "web"), (None, "é"), ("fr", "mail")]
    found = [(i, t, *rng.choice(groups)) for i, t in enumerate(texts)]
    found += [found[5], found[5], (900, None, "xx", "a"), (901, "", "xx", "b")]
    return [(*r, "clash", 0) for r in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def failures(text, doc_id, firsts):
    words = WORD.findall(text)
    tests = [
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search("[#$%&*|]", text) is not None,
        firsts[text] < doc_id,
    ]
    return {letter for letter, failed in zip("ABCDE", tests) if failed}


def test_filter_audit_equals_running_every_order(spark, docs, rows):
    labels = {i: (i % 3 == 0, i % 4 == 0) for i in range(0, 170, 2)}
    table = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    firsts = {}
    for i, text, *_ in rows:
        firsts[text or ""] = min(i, firsts.get(text or "", i))
    parts = defaultdict(list)
    for i, text, _, source, *_ in rows:
        parts[source or ""].append((failures(text or "", i, firsts), *labels.get(i, (False, False))))
    expected = {}
    removed_by = Counter()
    for part, documents in parts.items():
        for order in permutations("ABCDE"):
            left = documents
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                redundant = sum(letter in d[0] for d in documents) - len(gone)
                unique = sum(d[0] == {letter} for d in documents)
                removed_by[part, letter] += len(gone)
                expected[part, "".join(order), step] = [len(left), len(gone), redundant, unique, sum(d[1] for d in gone), sum(d[2] for d in gone)]
    found = filter_audit.audit_filters(docs, table).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:9]) for r in found} == expected
    assert len(found) == 120 * 5 * len(parts)
    assert all(r.shapley == removed_by[r.part, r.filter_order[r.step - 1]] for r in found)
    assert filter_audit.audit_filters(docs.limit(0), table).count() == 0


def test_matrix_columns_name_the_same_word_in_every_shard(docs, rows):
    shards = word_shards.word_shards(docs, ["doc_id"])
    words = {(r.shard << 31) + r.place: r.word for r in word_shards.shard_words(shards).collect()}
    counted = {}
    for r in filter_audit.term_matrix(shards).collect():
        for doc, a, b in zip(r.docs, r.starts, r.starts[1:]):
            counted[doc.doc_id] = {words[c]: n for c, n in zip(r["columns"][a:b], r["counts"][a:b])}
    columns = {c for r in filter_audit.term_matrix(shards).collect() for c in r["columns"]}
    assert len({words[c] for c in columns}) == len(columns)
    assert counted == {i: Counter(WORD.findall(text or "")) for i, text, *_ in rows}


def test_source_audit_equals_plain_counting(docs, rows):
    documents, occurrences, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        groups[lang].add(source)
        occurrences[lang, source].update(terms)
        documents[lang].update(set(terms))
    expected = {}
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 30]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((occurrences[lang, s] for s in sources), Counter()))
        own = {s: shares(occurrences[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - own[s][t], t.encode()) for t in kept if occurrences[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                for rank, (value, item) in enumerate(sorted(items), 1):
                    if part == "pair" or rank <= 50:
                        expected[lang, s, part, rank] = (item.decode(), -value)
    found = source_audit.compare_sources(docs).collect()
    assert len([k for k in expected if k[2] == "term"]) > 10
    assert {(r.lang, r.source, r.part, r["rank"]): (r["item"], r.value) for r in found} == expected
    assert len(found) == len(expected)
    assert source_audit.compare_sources(docs.limit(0)).count() == 0
