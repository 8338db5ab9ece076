"""Document operators against brute force, exact round trips and held-out accuracy, on rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from loopline.llm import byte_bpe, exact_duplicates, language_mixture, line_quality, near_duplicates, source_mixing, toxicity

SCHEMA = "doc_id long, text string, source string, digest string, size int"  # the last two names clash on purpose
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("nar", "vel", "dis", "gom", "pir", "hu")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = [prose(rng, n) for n in (80, 120, 300)]
    texts = [None, "", " \n\t ", "one", "One", "one two three four", "one two  three four", prose(rng, 9000), *base]
    texts += [edited(rng, base[i % 3], i % 12) for i in range(60)] + [base[0]] * 40 + [base[1].upper()]
    texts += [prose(rng, rng.randrange(3, 200)) for _ in range(60)]
    return [(i, t, None if i % 9 == 0 else f"s{i % 4}", "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_exact_duplicates(docs, rows):
    same = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[same(t)].append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(same(t).encode()).hexdigest())
            for i, t, *_ in rows for g in [groups[same(t)]]}
    assert {tuple(r) for r in exact_duplicates.exact_duplicates(docs).collect()} == want
    # A digest that most texts share must not merge them.
    weak = exact_duplicates.exact_duplicates(docs, digest=lambda c: F.length(c) % 2)
    assert {tuple(r) for r in weak.collect()} == want
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_dropping_duplicates_looks_at_id_and_text(spark):
    rows = [(5, "a b"), (3, "a  b"), (5, "c"), (3, "a  b"), (7, None), (7, None), (None, "c"), (None, "d"), (None, "d")]
    docs = spark.createDataFrame([(i, t, "s", "x", 1) for i, t in rows], SCHEMA)
    kept = exact_duplicates.drop_exact_duplicates(docs).select("doc_id", "text").collect()
    assert sorted(map(repr, map(tuple, kept))) == ["(3, 'a  b')", "(5, 'c')", "(7, None)", "(None, 'd')"]


def test_near_duplicates(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                if a < b and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_repeated_ids_keep_their_other_texts(spark):
    rng = random.Random(9)
    a, b = prose(rng, 60), prose(rng, 60)
    rows = [(3, b), (5, a), (5, b), (7, a.upper()), (8, edited(rng, a, 1)), (None, b), (None, "alone"), (9, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "s", "x", 1) for i, t in rows], SCHEMA)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(3, b), (5, a), (None, "alone"), (9, None), (9, "")}


def test_a_shared_passage_brings_no_groups_together(spark):
    """Two groups of near copies; one text of each holds a passage that the others lack."""
    rng = random.Random(10)
    passage, groups = prose(rng, 60), [prose(rng, 200) for _ in range(2)]
    texts = [edited(rng, g, 2) for g in groups for _ in range(20)]
    texts[0], texts[20] = texts[0] + " " + passage, passage + " " + texts[20]
    df = spark.createDataFrame(list(enumerate(texts)), "doc int, text string")
    sketches = df.select("doc", near_duplicates.sketched(F.col("text")).alias("s")).select(F.col("doc").cast("long").alias("node"), "s.*")
    groups = sketches.join(near_duplicates.candidate_groups(sketches), "node").groupBy("component").agg(F.collect_set("node").alias("docs"))
    assert sorted(sorted(r.docs) for r in groups.collect()) == [list(range(20)), list(range(20, 40))]


def test_large_groups_are_compared_in_parts(docs, rows, monkeypatch):
    want = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()))
    monkeypatch.setattr(near_duplicates, "PART_SIGNATURES", 7)
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 900)
    monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", 1)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == want


def test_source_mix(docs, rows):
    size = {i: len((t or "").split()) for i, t, *_ in rows}
    total, taken = Counter(), Counter()
    for i, _, s, *_ in rows:
        total[s] += size[i]
    target = {}
    mixed = source_mixing.with_repeats(docs, source_mixing.mixing_plan(docs)).collect()
    assert sorted(r.document.doc_id for r in mixed) == sorted(size)
    # Documents go by their random key; a source takes whole epochs, then the first documents of the next.
    keys = {r.doc_id: r.key for r in docs.select("doc_id", source_mixing.random_key(F.col("doc_id"), 17).alias("key")).collect()}
    for s in total:
        repeats = [r.repeats for r in sorted(mixed, key=lambda r: (keys[r.document.doc_id], r.document.doc_id))
                   if r.document.source == s and size[r.document.doc_id]]
        assert repeats == sorted(repeats, reverse=True) and repeats[0] - repeats[-1] <= 1
    for r in mixed:
        assert 0 <= r.repeats <= 2 and r.source_size == total[r.document.source]
        taken[r.document.source] += r.repeats * size[r.document.doc_id]
        target[r.document.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(total.values())) < 1e-6 * sum(total.values())
    for s, t in target.items():
        longest = max(size[i] for i, _, x, *_ in rows if x == s)
        assert t <= 2 * total[s] and abs(taken[s] - t) <= longest / 2 + 1
    free = {s: t / w for s, t, w in zip(("s0", "s1", "s2", "s3", None), map(target.get, ("s0", "s1", "s2", "s3", None)),
                                        (5, 2, 1, 5, 2)) if t < 2 * total[s]}
    assert max(free.values()) - min(free.values()) < 1e-6 * max(free.values())
    named = docs.withColumns({"mix": F.lit("a"), "document": F.lit("b"), "repeats": F.lit("c"), "cut": F.lit("d")})
    taken = source_mixing.mixed_documents(named)
    assert taken.columns == named.columns and {tuple(r)[-4:] for r in taken.collect()} == {tuple("abcd")}


def test_byte_bpe(docs, rows):
    vocabulary = byte_bpe.Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    out = docs.select("text", byte_bpe.token_ids(F.col("text"), vocabulary).alias("ids")) \
        .withColumn("back", byte_bpe.decoded_bytes(F.col("ids"), vocabulary)).collect()
    for r in out:
        assert r.ids == peer.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()
    rng = random.Random(1)
    for _ in range(300):
        old = bytes(rng.choice(b"abthe  \n\xc3\xa9=") for _ in range(rng.choice((4, 30, 300))))
        new = bytes(rng.choice(b"the ") for _ in range(rng.randrange(5)))
        i = rng.randint(0, len(old))
        j = rng.randint(i, len(old))
        whole = old[:i] + new + old[j:]
        piece = byte_bpe.PieceEncoder(vocabulary).append(old[:i]).append(old[i:]).replace(i, j, new)
        assert piece.data == whole and piece.ids() == byte_bpe.PieceEncoder(vocabulary).append(whole).ids()


def test_toxicity(spark):
    """Made-up insults stand for toxic words."""
    rng = random.Random(2)
    bad = ["zogface", "wurmling", "blagger"]
    rows = [(i, prose(rng, 60) + (" " + " ".join(rng.choices(bad, k=3)) if i % 8 == 0 else "")) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs.where("doc_id < 800"), docs.where("doc_id < 800 and doc_id % 16 = 0").select("doc_id"), 0.125)
    odd = spark.createDataFrame([(8000, None), (8001, ""), (8002, "..."), (8003, prose(rng, 20000))], docs.schema)
    found = docs.where("doc_id >= 800").union(odd).withColumn("score", toxicity.toxicity_score(F.col("text"), model)).collect()
    wrong = sum((r.score >= 0.5) != (r.doc_id < 8000 and r.doc_id % 8 == 0) for r in found)
    assert len(found) == 404 and wrong <= 4
    assert toxicity.fit_toxicity(docs, docs.limit(0).select("doc_id"), 0.1).weights == {}


def test_languages(spark):
    rng = random.Random(3)
    make = {"aa": lambda n: " ".join(rng.choice(["lorum", "ipsal", "dolir"]) for _ in range(n)),
            "bb": lambda n: " ".join(rng.choice(["zwekt", "krvst", "ptchk"]) for _ in range(n))}
    docs = spark.createDataFrame([(i, make[x](30), x) for i in range(60) for x in [("aa", "bb")[i % 2]]], "doc_id long, text string, lang string")
    model = language_mixture.fit_languages(docs, docs.select("doc_id", F.col("lang").alias("label")))
    texts = [(make["aa"](20),), (make["aa"](60) + " " + make["bb"](30),), (None,), ("12 ... 3",), ("\U0001f600 \U0001f680!",)]
    got = [[x.lang for x in r.l] for r in spark.createDataFrame(texts, "text string").coalesce(1)
           .select(language_mixture.languages(F.col("text"), model).alias("l")).collect()]
    assert got == [["aa"], ["aa", "bb"], [], [], []]


def test_line_quality(spark):
    rng = random.Random(5)
    def text(good):
        lines = [prose(rng, 12) for _ in range(rng.randint(1, 6))]
        return "\n".join(lines if good else [" ".join(w + "###" for w in x.split()) for x in lines])
    docs = spark.createDataFrame([(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(400)], "doc_id long, text string, label int")
    model = line_quality.fit_quality(docs, docs.where("doc_id < 300").select("doc_id", "label"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None)], docs.schema)
    found = docs.where("doc_id >= 300").union(odd).withColumn("score", line_quality.quality_score(F.col("text"), model)).collect()
    assert sum((r.score >= 0.5) != r.label for r in found if r.label is not None) <= 2
    assert all(0 <= r.score <= 1 for r in found)
    assert line_quality.fit_quality(docs, docs.limit(0).select("doc_id", "label")) is None


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates.exact_duplicates(none).count() == near_duplicates.near_duplicates(none).count() == 0
    assert source_mixing.mixed_documents(none).count() == 0
    assert toxicity.fit_toxicity(none, none.select("doc_id"), 0.1).weights == {}


def test_modules_import_before_a_session_exists():
    root = Path(__file__).parents[2]
    modules = ", ".join(f"loopline.llm.{p.stem}" for p in (root / "loopline/llm").glob("[a-z]*.py"))
    subprocess.run([sys.executable, "-c", f"import {modules}"], cwd=root, check=True)
