"""The corpus jobs return what plain versions say, on whole small tables."""

import hashlib
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cadenza.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(root):
    return {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{root}/documents.parquet").to_pylist()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoded_documents(spark, root, texts):
    library = Tokenizer.from_file(jobs.word_tokenizer())
    library.no_truncation()
    library.no_padding()
    for r in jobs.encode_documents(spark, root).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))


def test_packed_documents(spark, root, texts):
    library = Tokenizer.from_file(jobs.word_tokenizer())
    ids = {i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    rows = sorted(jobs.pack_corpus(spark, root).collect(), key=lambda r: (r.doc_id, r.start))
    ends = dict.fromkeys(texts, 0)
    for r in rows:
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[r.doc_id][r.start : ends[r.doc_id]]))
    assert ends == {i: len(x) for i, x in ids.items()}


def test_documents_with_secrets(spark, root, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for r in jobs.scan_documents_for_secrets(spark, root).collect():
        text = texts[r.doc_id]
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))
        assert tuple(r)[1:5] == (*(sum(f[1] == k for f in found) for k in range(3)), digest(listed))


def test_scored_documents(spark, root, texts):
    rows = jobs.score_documents(spark, root).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_judged_documents(spark, root, texts):
    rows = jobs.judge_documents(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        lines = [line for line in text.split("\n") if WORD.search(line)]
        words = WORD.findall(text)
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words)) and not (r.base_failed and r.kept)


def test_pipeline_keeps_clean_documents_and_every_token(spark, texts):
    import corpus_pipeline

    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = {r["doc_id"] for r in pq.read_table(f"{small}/documents.parquet").to_pylist()}
    pieces = corpus_pipeline.run(spark, small).collect()
    kept = {r.doc_id for r in pieces}
    assert kept <= documents and len(kept) > 0.7 * len(documents)
    assert {r.doc_id: r.doc_tokens for r in pieces} == {i: sum(r.length for r in pieces if r.doc_id == i) for i in kept}
