"""Sharding, rules, languages, quality, near duplicates, passages and neighbours
against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from evpanel.llm import language_mixture, line_quality
from evpanel.llm.components import connected_components
from evpanel.llm.host_rules import apply_rules
from evpanel.llm.near_duplicates import Similarity, near_duplicates
from evpanel.llm.passages import SpanRule, remove_repeated_passages, split_sentences
from evpanel.llm.sharding import assign_shards, rendezvous_shard
from evpanel.llm.vector_search import nearest_neighbours
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, words: int) -> str:
    """Made-up sentences of random letters."""
    out = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)]
    return " ".join(w + "." if n % 9 == 8 else w for n, w in enumerate(out))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with near copies of one another, a hub and its variants."""
    rng = random.Random(5)
    out: list[str | None] = [None, "", " \n", "one", "one two", "ONE two", "* # $ % " * 60]
    for _ in range(12):
        words = prose(rng, 120).split(" ")
        for changes in (0, 0, 1, 2, 3, 4, 6):
            changed = list(words)
            for at in rng.sample(range(120), changes):
                changed[at] = "changed" + str(rng.random())
            out.append(" ".join(changed))
    return out


def table(spark, texts):
    rows = [(n, t, f"host{n % 3}" if n % 5 else None, "clash") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")


def test_new_shards_take_rows_only_into_themselves(spark):
    rows = spark.range(4000).withColumn("shard", F.lit("clash"))
    out = assign_shards(rows, "id", [1.0, 1.0, 2.0]).withColumn("grown", rendezvous_shard(F.col("id"), [1.0, 1.0, 2.0, 1.0]))
    out = out.toPandas()
    assert sorted(out["id"]) == list(range(4000))
    assert ((out["grown"] == out["shard"]) | (out["grown"] == 3)).all()
    assert abs((out["shard"] == 2).mean() - 0.5) < 0.05 and abs((out["grown"] == 3).mean() - 0.2) < 0.05
    for _, slots in out.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert assign_shards(rows.limit(0), "id", [1.0, 1.0]).count() == 0


def test_rows_of_one_key_share_a_shard_without_gaps(spark):
    rows = spark.range(3000, numPartitions=5).select(F.when(F.col("id") % 3 > 0, F.col("id") % 2).alias("key"))
    out = assign_shards(rows, "key", [1.0] * 4).toPandas()
    assert len(out) == 3000 and (out.groupby("key", dropna=False)["shard"].nunique() == 1).all()
    for _, slots in out.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_components_of_a_chain_and_a_star(spark):
    links = [(n + 1, n) for n in range(30)] + [(100, n) for n in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(31)} | {n: 100 for n in range(100, 130)}


@pytest.mark.parametrize("rule", [Similarity(), Similarity(words=3, percent=85)])
def test_near_duplicates_match_all_pairs(spark, texts, rule):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        grams = {tuple(words[i : i + rule.words]) for i in range(len(words) - rule.words + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= rule.percent * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in near_duplicates(docs.union(docs.limit(9)), rule).collect()}
    assert {k: r.component_id for k, r in found.items()} == dict(enumerate(group))
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(s) for k, s in enumerate(sets)}
    assert near_duplicates(docs.limit(0), rule).count() == 0


def test_repeated_passages_stay_once(spark):
    rng = random.Random(9)
    passage = prose(rng, 60)
    own = [prose(rng, 80) for _ in range(6)]
    texts = [f"{t}\n{passage}\n{t[::-1]}" for t in own] + [None, "", "Short. Short. Short."]
    out = {r.record.doc_id: r for r in remove_repeated_passages(table(spark, texts)).collect()}
    assert out[0].text == texts[0] and out[0].n_removed == 0
    for n in range(1, 6):
        assert own[n] in out[n].text and own[n][::-1] in out[n].text
        assert passage[:200] not in out[n].text and len(out[n].text) < len(texts[n]) - 0.8 * len(passage)
    assert [out[n].text for n in (6, 7, 8)] == texts[6:]
    for text in [*texts[:2], "a  b\n\n. x " * 40]:
        assert "".join(split_sentences(text, SpanRule())) == text


def test_passages_without_marks_repeat_at_any_offset(spark):
    rng = random.Random(12)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))  # made-up words
    passage = words(60)
    around = [(words(n), words(25 - n)) for n in (3, 8, 14, 21)]
    texts = [f"{a} {passage} {b}. {words(9)}." for a, b in around] + ["again " * 500]
    out = {r.record.doc_id: r for r in remove_repeated_passages(table(spark, texts)).collect()}
    assert out[0].text == texts[0]
    for n, (before, after) in list(enumerate(around))[1:]:
        assert out[n].text.startswith(before) and after in out[n].text
        assert len(set(passage.split()) & set(out[n].text.split())) <= 20
    assert 12 <= len(out[4].text.split()) <= 40  # the first occurrence stays whole


def test_passages_of_scripts_without_spaces(spark):
    rng = random.Random(13)
    for low, size, mark in ((0x4E00, 3000, "。"), (0x3042, 70, "！"), (0x0E01, 46, " ")):
        signs = lambda n: "".join(chr(low + rng.randrange(size)) for _ in range(n))  # made-up text
        passage = mark.join(signs(30) for _ in range(5))
        around = [(signs(n), signs(40 - n)) for n in (4, 15, 31)]
        texts = [f"{a}{passage}{b}{mark}" for a, b in around]
        out = {r.record.doc_id: r.text for r in remove_repeated_passages(table(spark, texts)).collect()}
        assert out[0] == texts[0]
        for n in (1, 2):
            assert out[n].startswith(around[n][0]) and around[n][1] in out[n]
            assert len(out[n]) < len(texts[n]) - 90
        assert "".join(split_sentences(texts[0], SpanRule())) == texts[0]


def test_rule_counts_match_plain_python(spark, texts):
    texts = [*texts, "a b c\nx\na b c\n\n a b c", "é ü\né ü"]
    judged = {r.record.doc_id: r for r in apply_rules(table(spark, texts)).collect()}
    for n, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        counts = judged[n].counts
        assert tuple(counts) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert judged[n].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (judged[n].base_failed and judged[n].kept)
    assert apply_rules(table(spark, texts).limit(0)).count() == 0


def test_a_bad_host_takes_its_documents_with_it(spark):
    rng = random.Random(2)
    rows = [(n, prose(rng, 80) if n % 20 == 0 or n >= 200 else "short", "bad" if n < 200 else f"good{n % 4}") for n in range(400)]
    kept = apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("kept")
    assert {r.record.source for r in kept.collect()} == {"good0", "good1", "good2", "good3"}


def test_language_shares_of_mixed_text(spark):
    rng = random.Random(4)
    speak = {k: (lambda n, letters=letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))) for k, letters in {"aa": "abcde", "bb": "fghij", "cc": "klmno"}.items()}
    rows = [(speak[k](60), k) for k in speak for _ in range(20)] + [(None, "aa"), ("x", None)]
    model = language_mixture.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = [speak["bb"](40), speak["aa"](60) + " " + speak["cc"](30), None, "12 !?", ""]
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(asked)], "id int, text string")
    found = [r.f for r in docs.orderBy("id").select(language_mixture.identify(docs["text"], model).alias("f")).collect()]
    assert [f.lang for f in found] == ["bb", "aa", "und", "und", "und"]
    assert found[0].score == 1.0 and abs(found[1].score - 2 / 3) < 0.05 and abs(found[1].shares[2] - 1 / 3) < 0.05


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    scores, lengths, ties = rng.normal(size=7), np.array([3, 0, 4]), rng.normal(size=(2, 2))
    found, pairs = line_quality.marginals(scores, lengths, ties)
    start, total = 0, np.zeros((2, 2))
    for length in (3, 4):
        weight, good = 0.0, np.zeros(length)
        joint = np.zeros((2, 2))
        for code in range(2**length):
            states = [code >> k & 1 for k in range(length)]
            p = np.exp(sum(scores[start + k] * s for k, s in enumerate(states)) + sum(ties[a, b] for a, b in zip(states, states[1:], strict=False)))
            weight, good = weight + p, good + p * np.array(states)
            for a, b in zip(states, states[1:], strict=False):
                joint[a, b] += p
        assert np.allclose(found[start : start + length, 1], good / weight)
        start, total = start + length, total + joint / weight
    assert np.allclose(pairs, total)


def test_line_quality_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = [(n, "\n".join(prose(rng, 20) if n % 2 else "!! ## " * 9 for _ in range(3)), n % 2) for n in range(200)]
    known = spark.createDataFrame(rows[:120], "id long, text string, label int")
    texts, labels = known.select("id", "text"), known.select("id", "label")
    model = line_quality.train(texts, labels)
    asked = spark.createDataFrame([*rows[120:], (999, None, 0), (998, "", 0)], "id long, text string, label int")
    out = asked.withColumn("score", line_quality.quality(asked["text"], model)).collect()
    assert all((r.score > 0.5) == bool(r.label) for r in out if r.id < 900)
    assert all(0 <= r.score <= 1 for r in out)
    assert (line_quality.train(texts, labels.limit(0)).weights == 0).all()


def test_labelled_texts_are_not_shuffled(spark, monkeypatch, scratch):
    plans, frame = [], type(spark.range(1))
    collect = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or collect(df))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        spark.range(50).selectExpr("id", "repeat('a line of words\\n', 30) AS text").write.parquet(f"{scratch}/texts")
        texts = spark.read.parquet(f"{scratch}/texts")
        line_quality.train(texts, spark.range(50).selectExpr("id", "int(id % 2) AS label"), line_quality.Training(documents=10, lines=7))
    finally:
        spark.conf.set(threshold, before)
    above = plans[0][: re.search(r"FileScan parquet \[id#\d+L,text", plans[0]).start()]
    assert "BroadcastHashJoin" in above and "Exchange" not in above


def test_neighbours_of_one_direction_rank_by_id(spark):
    same = [(n, [float(n % 9 + 1) * x for x in (0.3, -0.7, 0.2)]) for n in range(40)]
    across = [(n, [float(n == 100 + k) for k in range(3)] + [0.0] * 2 + [1.0]) for n in range(100, 130)]
    found = lambda rows: nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), spark.createDataFrame(rows[:1], "vec_id long, embedding array<double>"), k=5)
    for rows in (same, across, [(n, [1.0] * 400 if n == 100 else [float(k == n) for k in range(400)]) for n in range(100, 390)]):
        first = [r.vec_id for r in found(rows).orderBy("rank").collect()]
        assert first == [rows[0][0] + n for n in ((1, 2, 3, 4, 5) if rows is not across else (3, 4, 5, 6, 7))]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(900, 8)).round(3)
    vectors[100:160] = vectors[0]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] + [1.0] * 7), (2003, [None] + [1.0] * 7), (2004, [float("inf")] * 8)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(docs, docs.filter("vec_id % 50 = 0"), k=5).toPandas()
    exact = np.array([np.float32(v) for v in vectors], dtype=float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    assert sorted(found["query_id"].unique()) == list(range(0, 900, 50))
    for query, rows in found.groupby("query_id"):
        score = (unit @ unit[query]).round(12)
        score[query] = -2
        assert rows.sort_values("rank")["vec_id"].tolist() == np.lexsort((np.arange(900), -score))[:5].tolist()
    loose = nearest_neighbours(docs, docs.filter("vec_id % 50 = 0"), k=5, relax=1.5).toPandas()
    assert len(loose.merge(found, on=["query_id", "vec_id"])) >= 0.9 * len(found)
    assert nearest_neighbours(docs.limit(0), docs).count() == 0


def test_trees_and_queries_do_not_meet_by_width_alone(spark):
    docs = spark.range(50).selectExpr("id AS vec_id", "array(1.0, id) AS embedding")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = nearest_neighbours(docs, docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "hashpartitioning(" in plan and not re.search(r"hashpartitioning\(width#\d+, \d+\)", plan)
