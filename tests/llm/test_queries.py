"""The named jobs and the corpus pipeline on small tables built here, and on empty ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
from zlib import crc32

import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from loopline.llm import byte_bpe, queries
from tests.llm.test_documents import edited, prose

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int", "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string", "embeddings": "vec_id long, embedding array<float>, label int"}
JOBS = [queries.url_verdicts, queries.nearest_vectors, queries.document_toxicity, queries.near_duplicate_documents,
        queries.token_digests, queries.document_languages, queries.document_quality, queries.source_mix,
        queries.exact_duplicate_documents, queries.benchmark_like_documents, queries.stored_token_digests]


def store(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def documents():
    """Made-up prose: English-like words are good text, hash marks are junk, and 'zogface' is an insult."""
    rng = random.Random(12)
    rows = []
    for i in range(1, 401):
        text = prose(rng, rng.randrange(25, 90))
        if i % 5 == 1:
            text = " ".join(w + "###" for w in text.split())
        if i % 8 == 3:
            text += " zogface wurmling zogface"
        rows.append([i, text, "aa" if i % 2 else "bb", f"s{i % 3}"])
        if i % 2 == 0:
            rows[-1][1] = re.sub("[aeiou]", "ø", rows[-1][1])
    rows[50][1], rows[51][1], rows[60][1] = rows[11][1], edited(rng, rows[11][1], 1), "  ".join(rows[11][1].split(" "))
    rows += [[500, None, None, None], [501, "", "aa", None], [502, "\U0001f600 12", "bb", "s1"]]
    return [(i, t, lang, s, len(t or "")) for i, t, lang, s in rows]


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    pages = [(i, f"http://h{i % 3}.example.{'net' if i % 2 else 'org'}/{'en' if i % 4 == 1 else 'fr'}/{i}?x") for i in range(1, 41)]
    return store(spark, str(tmp_path_factory.mktemp("tables")), {
        "documents": documents, "labels": [(d[0], int("###" not in (d[1] or "")), int("zogface" in (d[1] or ""))) for d in documents],
        "pages": [(i, u, "") for i, u in pages] + [(50, None, None)], "benchmark": [(1, documents[0][1])]})


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_no_rows(spark, tmp_path, job):
    assert job(spark, store(spark, str(tmp_path), {})).count() == 0


def test_models_keep_their_held_out_folds(spark, documents, tables):
    texts = {d[0]: d for d in documents}
    for job, folds, kept, threshold, right in (
            (queries.document_toxicity, 5, 0, 0.5, lambda d: "zogface" in (d[1] or "")),
            (queries.document_quality, 5, 0, 0.3, lambda d: "###" not in (d[1] or ""))):
        found = job(spark, tables).collect()
        assert sorted(r.doc_id for r in found) == sorted(texts)
        assert all(r.held_out == (crc32(str(r.doc_id).encode()) % folds == kept) for r in found)
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= threshold) for r in found)
        wrong = [r.doc_id for r in found if r.held_out and r.doc_id < 500 and r.predicted != right(texts[r.doc_id])]
        assert len(wrong) <= 3
    found = queries.document_languages(spark, tables).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id >= 500} == {500: "und", 501: "und", 502: "und"}
    assert sum(r.lang_pred != texts[r.doc_id][2] for r in found if r.doc_id < 500) <= 2


def test_jobs_without_labels_still_score_every_document(spark, documents, tmp_path):
    folder = store(spark, str(tmp_path), {"documents": documents[:30]})
    for job in (queries.document_toxicity, queries.document_quality):
        assert {r.doc_id for r in job(spark, folder).collect()} == {d[0] for d in documents[:30]}


def test_url_verdicts(spark, tables):
    got = {r.page_id: r for r in queries.url_verdicts(spark, tables).collect()}
    assert len(got) == 41 and (got[50].host, got[50].path, got[50].rule, got[50].verdict) == ("", "", None, "allow")
    for i in range(1, 41):
        rule = ("example.net/en/" if i % 4 == 1 else "net/") if i % 2 else "org/fr/"
        assert (got[i].host, got[i].rule) == (f"h{i % 3}.example.{'net' if i % 2 else 'org'}", rule)
        assert got[i].path == f"/{'en' if i % 4 == 1 else 'fr'}/{i}" and got[i].verdict == ("block" if rule == "net/" else "allow")


def test_token_jobs(spark, documents, tables):
    folder = os.environ["TOKENIZER_DIR"]
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=byte_bpe.Vocabulary.from_file(f"{folder}/byte_bpe_50k.tiktoken").ranks)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in queries.token_digests(spark, tables).collect()}
    ids = {d[0]: peer.encode_ordinary(d[1] or "") for d in documents}
    assert got == {d[0]: (len(ids[d[0]]), sha(" ".join(map(str, ids[d[0]])).encode()), sha((d[1] or "").encode())) for d in documents}
    other = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    want, start = [], 0
    for i, text, *_ in sorted(documents, key=lambda d: d[0]):
        ids = other.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((i, start, len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(map(tuple, queries.stored_token_digests(spark, tables).collect())) == want


def test_pipeline_stages(spark, documents, tables, tmp_path):
    docs, rows = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).checkpoint()
        rows[name] = [r.doc_id for r in docs.collect()]
        if name != "tokens":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    toxic = {d[0] for d in documents if "zogface" in (d[1] or "")}
    assert len(toxic & set(rows["toxicity"])) <= 2 and len(set(rows["toxicity"]) - toxic) >= len(documents) - len(toxic) - 2
    # 51 and 61 repeat text 12, 52 nearly does; 500 and 501 are both empty.
    same = {12, 51, 61} & set(rows["toxicity"])
    assert same & set(rows["exact dedup"]) == {min(same)} and 501 not in rows["exact dedup"]
    assert set(rows["exact dedup"]) - set(rows["near dedup"]) <= {52}
    assert set(rows["source mix"]) <= set(rows["near dedup"]) and sorted(rows["tokens"]) == sorted(rows["source mix"])
    assert corpus_pipeline.run(spark, store(spark, str(tmp_path), {})).count() == 0
