"""Removal of repeated passages against plain Python. All texts are made up."""

from __future__ import annotations

import random

from evpanel.llm.passages import SpanRule, remove_repeated_passages

SCHEMA = "doc_id long, text string, source string"


def sentences_of(rng: random.Random, count: int) -> list[str]:
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 7)))
    return [" ".join(word() for _ in range(rng.randint(2, 19))) + rng.choice(".!?") for _ in range(count)]


def expected_texts(docs: dict[int, list[str]], rule: SpanRule) -> dict[int, str]:
    """From every sentence on, the shortest run with enough words and sentences
    is looked up; what stands under any but the first of equal runs goes."""
    spans: dict[tuple, list[tuple]] = {}
    for doc, sentences in docs.items():
        sizes = [len(s.split()) for s in sentences]
        for first in range(len(sentences)):
            for end in range(first + 1, len(sentences) + 1):
                words = sum(sizes[first:end])
                if words >= rule.longest or (words >= rule.words and end - first >= rule.sentences):
                    spans.setdefault(tuple(sentences[first:end]), []).append((doc, first, end))
                    break
    gone = set()
    for places in spans.values():
        kept = min(places)
        for doc, first, end in places:
            gone |= {(doc, n) for n in range(first, end) if (doc, first) != kept[:2] and not (doc == kept[0] and n < kept[2])}
    return {doc: " ".join(s for n, s in enumerate(own) if (doc, n) not in gone) for doc, own in docs.items()}


def test_short_sentences_are_never_cut(spark):
    rng = random.Random(21)
    known = sentences_of(rng, 60)
    docs = {}
    for doc in range(60):
        own = sentences_of(rng, 12)
        for _ in range(rng.randrange(3)):
            start, at = rng.randrange(50), rng.randrange(len(own))
            own[at:at] = known[start : start + rng.randint(1, 8)]
        docs[doc] = own
    rows = [(doc, " ".join(own), "web") for doc, own in docs.items()]
    found = {r.record.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = expected_texts(docs, SpanRule())
    assert {doc: text.split() for doc, text in found.items()} == {doc: text.split() for doc, text in expected.items()}
    assert sum(len(found[doc]) < len(text) for doc, text, _ in rows) > 20


def test_texts_that_share_an_id_keep_their_own(spark):
    rng = random.Random(22)
    shared, alone, other = (" ".join(sentences_of(rng, 8)) for _ in range(3))
    rows = [(1, shared, "a"), (2, shared, "b"), (2, alone, "c"), (2, alone, "c"), (None, shared, "d"), (3, other + " " + shared, "e")]
    out = [(r.record.doc_id, r.record.source, (r.text or "").strip()) for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(out, key=str) == sorted(
        [(1, "a", shared), (2, "b", ""), (2, "c", alone), (2, "c", alone), (None, "d", shared), (3, "e", other)], key=str
    )
