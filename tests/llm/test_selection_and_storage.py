"""Hard negatives, importance resampling and token files against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import io
import math
import os
import random
import re
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loopline.llm import importance_resampling, token_files
from loopline.llm.hard_negatives import hard_negatives

DOCUMENT = "doc_id long, text string, features string, file string"  # the last two names clash on purpose


def mined(rows: list[tuple]) -> list[tuple]:
    """Negatives by comparing every anchor with every row."""
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, vector) in usable.items():
        if a % 50:
            continue
        scores = sorted((-sum(map(int.__mul__, vector, v)), i, x) for i, (x, v) in usable.items()
                        if i != a and len(v) == len(vector))
        for p, i, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(n, j) for n, j, x in scores if x != label and -50 * p <= -100 * n <= -95 * p][:3]
            out += [(a, i, k, j, -p, -n) for k, (n, j) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_match_brute_force(spark, spread):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((6, 12))
    table = centres[rng.integers(0, 6, 700)] + spread * rng.standard_normal((700, 12))
    table[200:260] = table[200]
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(table)]
    rows += [(800, None, rows[0][2]), (850, 1, None), (900, 1, [float("nan")] * 12), (950, 1, [None] * 12), (1000, 1, []),
             (1050, 2, [1.0, 2.0]), (1051, 2, [1.0, 2.0]), (1052, 3, [0.5, 1.5]), (1100, 9, [0.0] * 12)]
    df = spark.createDataFrame(rows + rows[:3], "vec_id long, label int, embedding array<double>")
    found = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 50 == 0).collect()))
    assert found == mined(rows) and len(found) > 50
    assert hard_negatives(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = ["Alpha", "beta", "gamma3", "d\u00e9j\u00e0", "\u00c9T\u00c9", "x", "<|endoftext|>", "it's", "\u4f60\u597d", "\U0001f600"]
    gaps = [" ", "  ", ", ", "\n \n", "   ", "\u00a0", "\t", " \x1c ", "."]
    made = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(n)) for n in (1, 19, 20, 21, 60, 9000, *range(2, 40))]
    return list(enumerate([None, "", "  ", "...", made[4], *made]))


def test_resampling_matches_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(importance_resampling, "BYTES_AT_ONCE", 1 << 12)

    def features(text):
        w = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        return len(w), [crc32(f) % 10000 for f in w + [a + b" " + b for a, b in zip(w, w[1:])]]

    target = ["alpha beta gamma3 alpha beta", None]
    docs = {i: features(t) for i, t in texts}
    s, t = Counter(f for _, fs in docs.values() for f in fs), Counter(f for x in target for f in features(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)]
    want = {}
    for i, (_, fs) in docs.items():
        weight = sum(gain[f] for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    long_enough = sorted((-want[i][2], i) for i, (n, _) in docs.items() if n >= 20)
    for rank, (_, i) in enumerate(long_enough[:25 * len(long_enough) // 100], 1):
        want[i][3] = rank
    df = spark.createDataFrame([(i, x, "a", "b") for i, x in texts], DOCUMENT).repartition(4)
    wanted = spark.createDataFrame([(x,) for x in target], "text string")
    found = importance_resampling.resampling_scores(df, wanted).collect()
    assert {r.doc_id: list(r)[1:] for r in found} == want and len(found) == len(texts)
    drawn = importance_resampling.resampled_documents(df, wanted)
    assert drawn.columns == df.columns and {r.doc_id for r in drawn.collect()} == {i for i, w in want.items() if w[3]}
    assert importance_resampling.resampling_scores(df.limit(0), wanted.limit(0)).count() == 0


def test_token_files_round_trip(spark, texts, scratch, monkeypatch):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    peer = Tokenizer.from_file(name)
    peer.encode_special_tokens = True
    want = {i: peer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts}
    df = spark.createDataFrame([(i, t, "a", "b") for i, t in texts], DOCUMENT).repartition(4)
    token_files.write_token_files(df, scratch + "/ids", name)
    stored = token_files.read_token_files(spark, scratch + "/ids")
    found = token_files.document_starts(stored).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted(want)
    start = 0
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id] and (r.start, r.n_tokens) == (start, len(want[r.doc_id]))
        start += r.n_tokens
    some = token_files.read_token_files(spark, scratch + "/ids", [3, 9]).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in some} == {i: want[i] for i in (3, 9)}

    # Plain tools read the same files as one stream of ids.
    files = [p.read_bytes() for p in sorted(Path(scratch, "ids").glob("part-*")) if p.stat().st_size]
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f), read_across_frames=True).read() for f in files)
    assert np.frombuffer(plain, "<u4").tolist() == [t for i in sorted(want) for t in want[i]]

    token_files.write_token_files(df.limit(0), scratch + "/none", name)
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0


def test_texts_reach_workers_in_small_batches(spark, scratch, monkeypatch):
    def sizes(batches):
        for b in batches:
            yield pa.record_batch({"size": pa.array([b.nbytes])})

    texts, seen, write = spark.range(200, numPartitions=1).selectExpr("id AS doc_id", "repeat('ab ', 1000) AS text"), [], DataFrameWriter.text

    def text(writer, *args, **options):
        seen.extend(r["size"] for r in texts.mapInArrow(sizes, "size long").collect())
        return write(writer, *args, **options)

    monkeypatch.setattr(token_files, "TEXT_BATCH", "100k", raising=False)
    monkeypatch.setattr(DataFrameWriter, "text", text)
    name, setting = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    token_files.write_token_files(texts, scratch + "/batches", name)
    assert len(seen) >= 5 and max(seen) < 150_000
    assert spark.conf.get(setting, None) == before
    assert token_files.read_token_files(spark, scratch + "/batches").count() == 200


def test_frequent_words_stay_known_while_rare_ones_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_WORDS", 50)
    words = token_files.WordIds(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8"))
    asked, model = [], words.model

    class Asked:
        def tokenize(self, piece):
            asked.append(piece)
            return model.tokenize(piece)

    words.model = Asked()
    for i in range(500):
        words.encode(f"{i} the end {'x' * 1000}")
        assert len(words) + len(words.older) <= 100
    assert asked.count("\u0120the") == asked.count("\u0120end") == 1
    assert max(map(len, words)) < 1000


def test_words_join_to_the_ids_of_the_whole_text():
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    peer, words = Tokenizer.from_file(name), token_files.WordIds(Path(name).read_text(encoding="utf-8"))
    peer.encode_special_tokens = True
    # Texts made up for the test, of parts that meet at awkward places.
    parts = [*"ab1_ ,.\n\t's\u00e9\u0301\u2014\u3000\u00a0\x1c\x85\u4e2d\u00b2", "  ", "the", "'ll", " 's", "</s>", "\r\n"]
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == peer.encode(text, add_special_tokens=False).ids, text


def test_only_requested_frames_are_read_and_checked(monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_FRAME", 10)
    builder = token_files.TokenFileBuilder(pa.int64())
    documents = {5: np.arange(35), 6: np.arange(1), 7: np.arange(20)}
    for i, ids in documents.items():
        builder.add(i, ids.astype("<u4").tobytes())
    body = bytearray(builder.body() + token_files.SEEKABLE.to_bytes(4, "little"))
    body[10] ^= 255  # damage made up for the test, inside the first document
    file = token_files.TokenFile(io.BytesIO(body))
    assert [np.frombuffer(file.ids(i), "<u4").tolist() for i in (1, 2)] == [[0], list(range(20))]
    with pytest.raises(zstandard.ZstdError):
        file.ids(0)
