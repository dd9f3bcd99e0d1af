"""Quality rules, mixing, sharding, encoding, scoring, personal data and URL rules on small made-up rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.llm import backoff_scores, personal_data, sharding, source_mix, token_quality, url_rules, word_bpe

WORD = re.compile(r"[^ \t-\r]+")


def test_quality_figures(docs, texts, no_docs, tokenizers):
    vocabulary = os.path.join(tokenizers, token_quality.VOCABULARY)
    found = {r.doc_id: r.quality for r in token_quality.judge(docs, vocabulary).collect()}
    for i, t in texts.items():
        words = WORD.findall(t or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        q = found[i]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (q.n_symbols, q.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)))
        assert q.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (q.base_failed and q.kept)
    assert token_quality.keep_good(no_docs, vocabulary).columns == no_docs.columns
    named = docs.withColumn("quality", F.lit("own"))
    kept = token_quality.keep_good(named, vocabulary)
    assert kept.columns == named.columns and {r.quality for r in kept.collect()} == {"own"}


def test_quality_separates_held_out_labels(spark, sf01, tokenizers):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    judged = token_quality.run_judge(spark, sf01).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99 and kept.get(0, 0) < 0.5


def test_fallback_share(spark, tokenizers):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers, token_quality.PIECE_VOCABULARY))
    texts = ["plain words only", "rare 𓀀 𓀁𓀂 signs and words", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: r.quality.fallback_share for r in token_quality.judge(docs, os.path.join(tokenizers, token_quality.VOCABULARY)).collect()}
    for t in texts:
        pieces = [p for w in WORD.findall(t or "") for p in model.encode(w)]
        assert found[t] == pytest.approx(sum(map(model.is_byte, pieces)) / max(len(pieces), 1))
    assert found[texts[0]] == 0 < found[texts[1]]


def test_script_is_that_of_most_letters(spark, tokenizers):
    # made-up words; each text begins with a Latin name
    chosen = random.Random(5)
    texts = {
        script: "Acme " + " ".join("".join(chr(chosen.randrange(*letters)) for _ in range(chosen.randint(2, 4))) for _ in range(120))
        for script, letters in {"hangul": (0xAC00, 0xD7A4), "arabic": (0x0621, 0x064B), "greek": (0x03B1, 0x03CA)}.items()
    }
    docs = spark.createDataFrame([(s, t, lang) for s, t in texts.items() for lang in (None, "xx")], "doc_id string, text string, lang string")
    vocabulary = os.path.join(tokenizers, token_quality.VOCABULARY)
    assert token_quality.keep_good(docs, vocabulary).count() == docs.count()
    mixed = {"Привет, world, как дела": "cyrillic", "Acme 漢字かな交じり": "han", "said Ωmega": "latin", "42 !": "other", None: "other"}
    rows = spark.createDataFrame([(t,) for t in mixed], "text string")
    assert {r.text: r.script for r in rows.select("text", token_quality.script_of("text").alias("script")).collect()} == mixed


def test_mix_meets_targets(docs, texts, no_docs):
    rows = source_mix.taken(source_mix.mix(docs, block=16)).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.target <= 3 * r.source_size
    assert all(taken[r.source] == math.floor(r.target) for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert source_mix.mixed_documents(no_docs).count() == 0


def test_targets_by_filling_up(spark):
    sizes = {"a": 100, "b": 5000, "c": 700, "d": 60, None: 2000}
    weight, full = dict(zip(sizes, (5, 2, 1, 5, 2))), set()
    while True:  # sources that would exceed three times their size stop there; the others share the rest
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        level = rest / sum(weight[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and level * weight[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    expected = {s: 3 * sizes[s] if s in full else level * weight[s] for s in sizes}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    assert full and {r.source: r.target for r in source_mix.source_targets(rows).collect()} == pytest.approx(expected)


def test_mixed_corpus_follows_the_schedule(spark):
    # made-up sources of 5:2:1 words, of which one is used up and repeated; any stretch has them in their target shares
    sizes = {"a": 400, "b": 3000, "c": 1500}
    rows = [(f"{source}{i}", source, "word " * 200) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "name string, source string, text string").withColumn("doc_id", F.xxhash64("name"))
    targets = {r.source: r.target for r in source_mix.source_targets(docs.select("source", F.lit(200).alias("size"))).collect()}
    mixed = [r.source for r in source_mix.mixed_documents(docs).select("source").collect()]
    assert abs(len(mixed) - len(rows)) <= 3
    for since in range(0, len(mixed) - 600, 600):
        part = Counter(mixed[since : since + 600])
        assert all(abs(part[s] / 600 - t / sum(targets.values())) < 0.04 for s, t in targets.items())


def test_schedule_is_even(spark):
    sources = spark.createDataFrame([("a", 1, 6000, 3.0, 6000.0), ("b", 2, 2000, 1.0, 2000.0)], "source string, number int, source_size long, weight double, target double")
    drawn = [r.number for r in source_mix.schedule(sources, 8000, 1).where("slot < 8000").orderBy("slot").collect()]
    assert all(abs(drawn[i : i + 400].count(2) - 100) <= 4 for i in range(0, 8000, 400))


def smallest_capacity(sizes: list[int], shards: int) -> int:
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, filled = 1, 0
        for s in sizes:
            used, filled = (used, filled + s) if filled + s <= capacity else (used + 1, s)
        if used <= shards:
            return capacity
    raise AssertionError


def test_shards(docs, texts, no_docs):
    rows = sharding.shard_documents(docs, shards=4).collect()
    size = {i: len((t or "").encode()) + 8 for i, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (size[i], zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert len({(texts[r.doc_id] or "", r.shard) for r in rows}) == len({t or "" for t in texts.values()})
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.shard_documents(no_docs).count() == 0


def test_capacity_is_the_smallest(spark):
    sizes = [(i * 7919) % 97 + 1 for i in range(300)]
    places = [i << 50 for i in range(150)] + [(200 << 50) + i for i in range(150)]  # half lie close together
    groups = spark.createDataFrame(list(zip(places, sizes, strict=True)), "place long, size long")
    totals = groups.withColumn("shard", sharding.shard_column(groups, 7)).groupBy("shard").sum("size").collect()
    assert max(r[1] for r in totals) == smallest_capacity(sizes, 7)


def test_encoding_equals_the_tokeniser(docs, texts, no_docs, tokenizers):
    path = os.path.join(tokenizers, word_bpe.VOCABULARY)
    tokeniser = word_bpe.load(path)
    for r in word_bpe.encode(docs, path).collect():
        ids = tokeniser.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == tokeniser.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode(no_docs, path).count() == 0


def test_scores_leave_the_document_out(spark, no_docs):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b a c"), (3, None), (4, "z")], "doc_id long, text string")
    found = {r.doc_id: r for r in backoff_scores.score(docs).collect()}
    # 7 words; document 2 has "a" twice, "b" and "c" once
    assert found[1].log_score == pytest.approx(math.log(2 / 7) + math.log(1 / 2))
    assert (found[1].n_known, found[3].log_score, found[4].log_score) == (1, 0, pytest.approx(math.log(1 / 7)))
    assert backoff_scores.score(no_docs).count() == 0


def test_personal_data(spark, no_docs):
    # made-up addresses and numbers
    texts = {
        1: "mail x.y@host.example.com, ip 10.0.0.1 and 300.1.1.1", 2: "+1 (555) 555-0100 10.0.0.1", 3: "4111111111111111 4111111111111111",
        4: "order 1234567890123456", 5: None, 6: "1" * 5000 + "@" * 5000,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.detect(docs).withColumn("all", personal_data.listed("spans")).collect()}
    assert found[1]["all"] == "email:5:25,ip:30:38"
    assert found[2]["all"] == "phone:0:17,ip:18:26"  # the strict phone pattern runs on into the address
    assert found[3]["all"] == "card:0:16,card:17:33" and found[3].base == []
    assert found[4]["all"] == found[5]["all"] == found[6]["all"] == ""
    assert personal_data.detect(no_docs).count() == 0


def test_url_rules(spark):
    urls = {
        "https://WWW.Example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.net/fr/x#y": ("a.net", "/fr/x", "net/fr/", "block"),
        "http://a.org/x.net/fr/": ("a.org", "/x.net/fr/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages).collect()} == urls


def test_wildcards_over_several_words():
    rules = (url_rules.Rule("a.b/" + "x" * 90 + "/*/end", "block"), url_rules.Rule("b/**.gif", "block"), url_rules.Rule("b/?/", "allow"))
    urls = ["." + u for u in ("a.b/" + "x" * 90 + "/any/end1", "a.b/" + "x" * 90 + "/a/b/end", "b/p/q/r.gif", "b/1/", "b/12/", "")]
    assert url_rules.Automaton(rules).match([u.encode() for u in urls]).tolist() == [0, -1, 1, 2, -1, -1]


def test_patterns_equal_plain_matching():
    chosen = random.Random(9)
    urls = ["".join(chosen.choices(["a", "bets", ".", "/", "cart", "tag/", "page/12", "x.pdf"], k=chosen.randint(1, 8))) for _ in range(2000)]
    rules, found = url_rules.FILTERS, url_rules.Automaton(url_rules.FILTERS).match([f".{u}".encode() for u in urls])
    plain = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    patterns = [re.compile("[^/]*[.]" + re.sub(r"\*\*|\*|\?|[^*?]+", lambda m: plain.get(m[0], re.escape(m[0])), r.text) + ".*", re.S) for r in rules]
    for url, number in zip(urls, found):
        fitting = [i for i, p in enumerate(patterns) if p.fullmatch(f".{url}")]
        assert number == (max(fitting, key=lambda i: (len(rules[i].text), -i)) if fitting else -1), url
