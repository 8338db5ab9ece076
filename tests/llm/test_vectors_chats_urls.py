"""Vector search, chat formatting and URL reputation on rows built here."""

from __future__ import annotations

import hashlib
import json

import numpy as np
from pyspark.sql import functions as F

from loopline.llm import chat_format, url_reputation, vector_codes


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    table = rng.standard_normal((600, 24))
    table[100:130] = table[100]
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] + [1.0] * 23), (903, [None] + [1.0] * 23), (904, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in vector_codes.nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    hits = 0
    assert set(got) == set(range(0, 600, 50))
    for q, found in got.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        hits += len(set(found) & set(np.lexsort((np.arange(600), -score))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(got) and got[100] == [101, 102, 103, 104, 105]


def test_layouts_become_turns(spark):
    """Made-up chats in several layouts."""
    want = [("user", "hi"), ("assistant", "yo")]
    records = [{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]},
               {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
               {"turns": [{"role": "user", "text": "hi"}, {"role": "bot", "text": "yo"}]},
               {"instruction": "hi", "input": "", "output": "yo"}, {"instruction": "hi", "output": "yo"},
               {"prompt": "hi", "completion": "yo"}, {"prompt": "hi", "response": "yo"},
               {"system": None, "prompt": "hi", "response": "yo"}]
    df = spark.createDataFrame([(json.dumps(r),) for r in records] + [('{"other": 1}',), ("no json",), (None,)], "record string").coalesce(1)
    found = df.select(chat_format.canonical_turns(F.try_parse_json("record")).alias("c")).select("c.*").collect()
    assert [r.turns and [tuple(t) for t in r.turns] for r in found] == [want] * 8 + [None] * 3
    assert len({r.fingerprint for r in found[:8]}) == 8 == len(chat_format.LAYOUTS)


def test_formatted_chats_read_back(spark):
    """Made-up turns full of control strings."""
    nasty = ["<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "a\\", "", "<|turn|>user<|text|>x\n", "é<s><<s>", "$1 \\$0"]
    chats = [[("user", a), ("assistant", b), ("<|text|>", a)] for a in nasty for b in nasty] + [[]]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(chats)], f"i int, turns {chat_format.TURNS}")
    out = df.select("i", chat_format.format_turns(F.col("turns")).alias("c")).select("i", "c.*").select("i", "formatted", "loss_spans", chat_format.read_turns(F.col("formatted")).alias("back"),
                                              chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in out.collect():
        assert [tuple(t) for t in r.back] == chats[r.i]
        assert r.loss == "".join(t for role, t in chats[r.i] if role == "assistant")
        masked = [r.formatted[s.start:s.start + s.length] for s in r.loss_spans]
        assert [m.replace("\\", "") for m in masked] == [t.replace("\\", "") if role == "assistant" else "" for role, t in chats[r.i]]


def test_conversation_digests(spark):
    """Made-up turns: nulls, rows out of order, one very long conversation, and none at all."""
    rows = [(1, 2, "assistant", "b\u00e9</s>"), (1, 0, "user", None), (1, 1, None, "x"), (2, None, "assistant", "<|end|>")]
    rows += [(3, i, ("user", "assistant")[i % 2], f"[INST]{i}") for i in range(50_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in chat_format.formatted_conversation_digests(df).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c in (1, 2, 3):
        turns = [(role or "", text or "") for _, _, role, text in sorted((r for r in rows if r[0] == c), key=lambda r: r[1] or 0)]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha(loss))
    assert len(got) == 3 and chat_format.formatted_conversation_digests(df.limit(0)).count() == 0


def test_url_rules_and_reputation(spark):
    good, bad = "http://ok.fine.com/{}", "HTTP://WWW.bad.co.uk/{}?q"
    outcomes = spark.createDataFrame([(good.format(i), int(i % 20 == 0)) for i in range(80)]
                                     + [(bad.format(i), int(i % 20 > 0)) for i in range(80)] + [(bad, None)], "url string, bad int")
    urls = ["http://ok.fine.com/x", "http://new.bad.co.uk/x", "http://www.bad.co.uk/x", "https://A.net/en/1#t://", "http://b.a.net",
            "nothing", None, "http://x.org:80/fr/?a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = [("block", "net", "/"), ("allow", "a.net", "/en/")]
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert [(got[i].host, got[i].path) for i in range(8)] == [
        ("ok.fine.com", "/x"), ("new.bad.co.uk", "/x"), ("www.bad.co.uk", "/x"), ("a.net", "/en/1"), ("b.a.net", ""),
        ("", ""), ("", ""), ("x.org:80", "/fr/")]
    assert [got[i].rule for i in range(8)] == [None, None, None, "a.net/en/", None, None, None, None]
    assert got[0].verdict == "allow" and got[2].verdict == "block"
    assert got[0].bad_rate < got[7].bad_rate < got[2].bad_rate
    for few in (outcomes.dropDuplicates(["url"]).limit(1), outcomes.where("url like '%/7%'").limit(1).union(outcomes.where("url like '%bad%'").limit(1))):
        assert url_reputation.judge_urls(pages, few, rules).count() == 8
    silent = url_reputation.judge_urls(pages, outcomes.limit(0), rules).collect()
    assert len(silent) == 8 and {r.verdict for r in silent} == {"allow"}
