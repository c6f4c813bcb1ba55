"""Conversation trees, subword pieces and spelling variants against plain Python.
All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from evpanel.llm import spelling_variants as spelling
from evpanel.llm.piece_encoding import Normaliser, PieceCoder, encode_pieces
from evpanel.llm.prefix_tree import NOBODY, Node, conversation_tree, radix_tree


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, out = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        own = members[prefix]
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = sum(saved[c] for c in children[prefix]) + (len(own) - 1) * len((prefix[-1][1] if prefix else "").encode())
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(own), len(prefix), parent, len(own), len(children[prefix]), leaves[prefix], saved[prefix], digest))
    return out


def test_conversation_tree_matches_plain_python(spark):
    rng = random.Random(1)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["a", "bé", "", "long " * 50]))
    conversations = {-7: [], 10**12: [("user", "x")] * 80}
    for conv in range(300):
        known = rng.choice(list(conversations.values()))
        conversations[conv] = known[: rng.randrange(len(known) + 1)] + [turn() for _ in range(rng.randrange(4))]
    rows = [(c, n, r or None, t or None, "extra") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", "extra"))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, prefix string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in conversation_tree(turns, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_nodes(conversations)
    assert conversation_tree(turns.limit(0)).count() == 0


def test_turns_without_number_come_first(spark):
    rows = [(1, 0, "b"), (1, None, "a"), (2, 5, "a")]
    nodes = conversation_tree(spark.createDataFrame(rows, "conv_id long, turn int, text string").selectExpr("*", "null AS role"))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in nodes.collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 1)]
    assert nodes.filter("depth = 0").first().ends_sha256 == NOBODY


def test_node_tables_grow():
    node = Node(b"")
    for n in range(256):
        node.put(n * 7 % 256, Node(bytes([n])))
        assert [node.child(k * 7 % 256).label for k in range(n + 1)] == [bytes([k]) for k in range(n + 1)]
        assert n == 255 or node.child((n + 1) * 7 % 256) is None
    root = radix_tree([b"aaaa", b"aabb", b"aa", b"b"])
    assert [c.label for c in root.children] == [b"aa", b"b"] and root.child(ord("a")).end == 2


SIGNS = [*"abcdefghij     ..,\n\t\r\0", *"éß▁漢字😀　ﬁÅ½ท①", "\xa0", "​", "</s>", "<0x41>"]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(2)
    return ["", " ", "  ", "a ", "▁", *("".join(rng.choices(SIGNS, k=rng.randrange(1, 60))) for _ in range(800))]


def test_pieces_and_spans_match_the_library(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = PieceCoder(path).whole
    rows = [*enumerate(odd_texts), (-1, None), (-2, "word " * 60_000)]
    found = {r.doc_id: r for r in encode_pieces(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()}
    for n, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[n].ids, dtype="<u4").tolist() == ids
        assert found[n].decoded == library.decode(ids)
        pieces = library.encode(text or "", return_type="proto").pieces
        assert found[n].starts == [0, *(p.begin for p in pieces), len((text or "").encode())]


@pytest.mark.parametrize("squeeze", [True, False])
@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc", "nfkc_cf"])
def test_normalisation_through_compiled_maps(odd_texts, rules, squeeze):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rules, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=squeeze
    )
    own = Normaliser(library.serialized_model_proto())
    for text in odd_texts:
        normal, offsets = library.normalize(text, with_offsets=True)
        found, places, sources = own.normalise(text)
        assert found == normal
        ends = np.cumsum([0] + [len(c.encode()) for c in normal])[:-1]
        mine = [int(sources[max(np.searchsorted(places, e, side="right") - 1, 0)]) for e in ends]
        assert mine == [len(text[:o].encode()) for o in offsets][: len(mine)]


def distance_one(a: str, b: str) -> bool:
    cuts = lambda w: {w[:n] + w[n + 1 :] for n in range(len(w))}
    swaps = {a[:n] + "?" + a[n + 1 :] for n in range(len(a))} & {b[:n] + "?" + b[n + 1 :] for n in range(len(b))}
    return a != b and (a in cuts(b) or b in cuts(a) or bool(swaps))


@pytest.mark.parametrize("gathered", [5_000, 3])
def test_spelling_variants_match_plain_python(spark, monkeypatch, gathered):
    monkeypatch.setattr(spelling, "GATHERED", gathered)
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randrange(4, 9))): rng.choice([1, 5, 6, 30, 200]) for _ in range(250)}
    words |= {"x" * 40_000: 5, "x" * 40_001: 30, "x" * 40_002: 160}
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,), ("",)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    kept = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    assert set(found) == set(kept)
    forms = {}
    for word, n in kept.items():
        near = [w for w in kept if abs(len(w) - len(word)) < 2 and (distance_one(w, word) if len(w) < 99 else len(w) != len(word))]
        best = min(near, key=lambda w: (-kept[w], w), default=None)
        forms[word] = best if best and kept[best] >= 5 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms[word])
        assert found[word].form_n == kept.get(forms[word])
    for word in kept:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert Counter(f is not None for f in forms.values())[True] > 20
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
