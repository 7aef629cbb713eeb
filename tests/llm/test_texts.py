"""Language, secrets, tokenization, chat formatting, url filtering and mixing."""

from __future__ import annotations

import os
import random
import string
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelval.llm import bpe, chat, language, linkgraph, mixing, secrets

# Made-up words per language, for the test only.
WORDS = {"aa": "the of and ing thing with over under river stone".split(),
         "bb": "der und schen lich über straße ungen keit zwei".split(),
         "cc": "que los ción mente está niño para ellas".split()}


def sentences(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(n))


def test_language_on_unseen_texts(spark):
    rng = random.Random(0)
    rows = [(k, sentences(rng, lang, 80), lang) for k in range(60) for lang in WORDS]
    rows += [(100, None, "aa"), (101, "", None), (102, "12 34 !!", "bb"), (103, "x", None), (104, "½²", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language.learn_languages(docs.where("doc_id < 40"))
    assert sorted(known) == ["aa", "bb", "cc"]
    got = docs.select("doc_id", "lang", language.predict_language(F.col("text"), known).alias("p")).collect()
    assert all(r.p.lang == r.lang for r in got if r.doc_id < 100)
    assert {r.doc_id: (r.p.lang, r.p.score) for r in got if r.doc_id in (100, 101, 102, 104)} == dict.fromkeys(
        (100, 101, 102, 104), ("und", 0.0))
    assert all(0 <= r.p.score <= 1 for r in got)
    kept = {r.doc_id for r in language.keep_identified(docs, docs).collect()}
    assert kept >= set(range(60)) and not kept & {100, 101, 102, 104}
    assert language.learn_languages(docs.where("false")) == {}
    assert language.keep_identified(docs.where("false"), docs).count() == 0


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    key = "Zx8Qw2LmP9rT4vB7nK1sD5fG3hJ6"
    texts = {"é password: hunter22 x": [("assign", 2, 20)], "Token='abc'": [], "secret: token: abcdefghij": [],
             "AKIA" + "A1" * 8: [("access", 0, 20)], "AKIA" + "A" * 15: [], "g" + "0af" * 8 + "g": [("hex", 1, 25)],
             "ſecret=abcdefgh": [], "API_KEY = " + "a1" * 12: [("assign", 0, 34), ("hex", 10, 34)],
             f"the bearer value {key} was sent": [("novel", 17, 45)], f"the river {key} was long": [],
             "authentication of user_name_number_1234567 and user_name_number_1234567": [], "": [], None: []}
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, id int")
    names = b"user_name_number authentication value token"
    found = docs.select("text", secrets.secret_spans(F.col("text"), names).alias("s")).collect()
    assert {r.text: [(x.kind, x.start, x.end) for x in r.s] for r in found} == texts
    clean = {r.id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[0] == "é [SECRET] x" and clean[7] == "[SECRET]" and clean[1] == "Token='abc'" and clean[12] is None


def test_secrets_in_assignments_and_of_several_parts(spark):
    # All credentials here are random characters, made up for the test.
    rng = random.Random(3)
    make = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n - 1)) + "7"
    texts, clean = [], []
    for before, after in (("aws_secret_access_key=", "\nREGION=x"), ("AUTH_KEY=", ""), ("http://a.org/?signature=", "&page=2")):
        texts.append(before + make(40) + after)
        clean.append(before + "[SECRET]" + after)
    for newline in ("\n", "\\n"):
        for last in ("Qk9=", make(30), make(64)):
            lines = [make(64) for _ in range(25)] + [last]
            texts.append(newline.join(["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----", "bye"]))
            clean.append(None)
    texts.append(f"Authorization: Bearer {make(36)}.{make(90)}.{make(43)} was sent")
    clean.append("Authorization: Bearer [SECRET].[SECRET].[SECRET] was sent")
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r.text for r in secrets.redact_secrets(docs).orderBy("id").collect()]
    for text, found, want in zip(texts, got, clean):
        if want is None:
            found, want = found.replace("\\n", "\n").replace("\\", "\n"), "-----BEGIN RSA PRIVATE KEY-----\n[SECRET]\n-----END RSA PRIVATE KEY-----\nbye"
        assert found == want, text


def test_tokens_equal_the_tokenizer_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_50k.json")
    library, codec, rng = Tokenizer.from_file(path), bpe.Codec(path), random.Random(6)
    parts = ["a", "the", " ", "  ", "\n", "'", "'s", "'ll", "é", "23", "!", "日本", "\u0085", "\u00a0", "\u3000", "\x1c",
             "<|endoftext|>", "--", "aaaa", "\U0001f600", "ing"]
    texts = ["", "a" * 5000, " " * 3000 + "x", "'" * 999 + "s"]
    for k in range(600):
        texts.append("".join(rng.choices(rng.choices(parts, k=3) if k % 2 else parts, k=rng.randrange(150))))
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == want
        assert codec.encode(text, part_bytes=8 if len(text) < 900 else 300) == want, text
        assert codec.decode(want) == library.decode(want, skip_special_tokens=False)
    name = bpe.ship_tokenizer(spark, path)
    docs = spark.createDataFrame([(t,) for t in [None, *texts[:9]]], "text string")
    got = docs.select("text", bpe.encode(F.col("text"), name).alias("t")).withColumn("back", bpe.decode(F.col("t"), name))
    got = got.withColumn("both", bpe.round_trip(F.col("text"), name))
    for r in got.collect():
        assert [*struct.unpack(f"<{len(r.t) // 4}I", r.t)] == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "") and tuple(r.both) == (r.t, r.back)


def test_chat_log_folds_and_reads_back(spark):
    # Chat turns made up for the test.
    log = [(1, 1, 0, "delta", "user", "Hel"), (1, 2, 0, "delta", None, "lo"), (1, 3, 1, "delta", "assistant", "bad"),
           (1, 4, 2, "delta", "user", "dropped"), (1, 5, 1, "regenerate", None, None),
           (1, 6, 1, "delta", "assistant", r"</turn> <turn x> </\turn> \ " + "\n"), (1, 7, 0, "edit", None, "Hello?"),
           (2, 1, 0, "delta", "a>\nb\\g", "<"), (2, 2, 5, "delta", "assistant", None), (3, 1, 0, "regenerate", None, None)]
    frame = spark.createDataFrame(log, "conv_id long, seq long, turn long, kind string, role string, text string")
    turns = {1: [("user", "Hello?"), ("assistant", r"</turn> <turn x> </\turn> \ " + "\n")],
             2: [("a>\nb\\g", "<"), ("assistant", "")], 3: [("", "")]}
    made = chat.render(chat.fold_events(frame)).select(
        "conv_id", chat.formatted(F.col("segments")).alias("text"), chat.learned_text(F.col("segments")).alias("loss"))
    got = made.withColumn("turns", chat.read_turns(F.col("text"))).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == turns
    assert {r.conv_id: r.loss for r in got} == {1: turns[1][1][1], 2: "", 3: ""}
    assert chat.render(chat.fold_events(frame.where("false"))).count() == 0


def folded(log: list[tuple]) -> dict:
    """The final messages of a log, applying one event after the other."""
    turns: dict = {}
    for conv, seq, turn, kind, role, text in sorted(set(log), key=lambda e: (e[0], e[1], e[3], e[4] or "", e[5] or "", -e[2])):
        if kind == "regenerate":
            for key in [k for k in turns if k[0] == conv and k[1] >= turn]:
                turns[key] = None
        old = turns.get((conv, turn)) or ""
        turns[conv, turn] = (text or "") if kind != "delta" else old + (text or "")
    return {key: text for key, text in turns.items() if text is not None}


def test_chat_logs_fold_like_applying_events_one_by_one(spark):
    rng = random.Random(6)
    log = [(1, 7, 0, "edit", "user", "y"), (1, 7, 0, "edit", "user", "y"), (2, 1, 0, "delta", "user", "x"), (2, 1, 0, "edit", "user", "y")]
    for conv in range(3, 40):
        log += [(conv, rng.randrange(12), rng.randrange(4), *rng.choice(
            [("delta", "user", rng.choice("abc")), ("edit", "user", rng.choice("de")), ("regenerate", "user", None)]))
            for _ in range(rng.randrange(15))]
    frame = spark.createDataFrame(log + rng.sample(log, 30), "conv_id long, seq long, turn long, kind string, role string, text string")
    assert {(r.conv_id, r.turn): r.text for r in chat.fold_events(frame).collect()} == folded(log)


def test_distrust_reaches_hosts_many_links_away(spark):
    chain = spark.createDataFrame([(f"h{k}", f"h{k + 1}") for k in range(20)], "source string, target string")
    pages = spark.createDataFrame([(k, f"http://h{k}/") for k in range(21)], "page_id long, url string")
    judged = linkgraph.judge_urls(pages, chain, {"h20/": "block"}).collect()
    assert {r.verdict for r in judged} == {"block"} and min(r.distrust for r in judged) > 0


def test_url_rules_and_link_verdicts(spark):
    urls = ["http://A.Good.org/x", "http://bad.net/x?y", "http://bad.net", "http://ok.example.net/en/1", "x", None, "",
            "http://farm.com/", "http://fan.com/#a", "http://lonely.com/a://b", "http://notnet/x", "HTTP://É.NET/a b"]
    pages = spark.createDataFrame([(k, u, "z") for k, u in enumerate(urls)], "page_id long, url string, host string")
    links = spark.createDataFrame([("farm.com", "bad.net")] * 3 + [("a.good.org", "fan.com"), ("farm.com", "fan.com")],
                                  "source string, target string")
    rules = {"net/": "block", "example.net/en/": "allow", "good.org/": "allow"}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in linkgraph.judge_urls(pages, links, rules).collect()}
    assert got == {0: ("a.good.org", "/x", "good.org/", "allow"), 1: ("bad.net", "/x", "net/", "block"),
                   2: ("bad.net", "", None, "block"), 3: ("ok.example.net", "/en/1", "example.net/en/", "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("farm.com", "/", None, "block"), 8: ("fan.com", "/", None, "allow"),
                   9: ("lonely.com", "/a://b", None, "allow"), 10: ("notnet", "/x", None, "allow"),
                   11: ("É.net", "/a b", "net/", "block")}
    html = spark.createDataFrame([("http://a.com/", "<a href='//B.org/x'><A HREF=http://a.com><a href=\"/x\">"), (None, None)],
                                 "url string, html string")
    assert [tuple(r) for r in linkgraph.host_links(html).collect()] == [("a.com", "b.org")]
    assert linkgraph.judge_urls(pages.where("false"), links.where("false"), rules).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    rows = [(k, sentences(rng, lang := ("aa", "aa", "aa", "bb")[k % 4], 30 + k % 50), lang, 1.0) for k in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "", "aa", 0.0)],
                                 "doc_id long, text string, domain string, tokens double")
    classifier = mixing.DomainClassifier.fit(docs.where("doc_id % 3 = 0"), ["aa", "bb"])
    rated = mixing.mixing_rates(docs, classifier, {"aa": 1, "bb": 1}).persist()
    total = rated.selectExpr("sum(mix_tokens) n", *[f"sum(mix_tokens * mix_rate * mix_posterior[{k}]) d{k}" for k in (0, 1)]).first()
    assert rated.count() == 402 and rated.where("mix_rate < 0").count() == 0
    assert total.d0 == pytest.approx(total.n / 2, rel=1e-4) and total.d1 == pytest.approx(total.n / 2, rel=1e-4)
    taken = mixing.take_mix(rated)
    assert taken.columns == docs.columns
    words = {r.domain: r.n for r in taken.where("text > ''").groupBy("domain").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert words["aa"] / words["bb"] == pytest.approx(1, abs=0.2)
    assert mixing.mixing_rates(docs.where("false"), classifier, {"aa": 1, "bb": 1}).count() == 0
    lone = mixing.DomainClassifier.fit(docs.where("domain = 'aa'"), ["aa", "bb"])
    assert mixing.mixing_rates(docs, lone, {"aa": 1, "bb": 1}).where("mix_rate is null").count() == 0
