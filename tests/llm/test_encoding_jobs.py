"""Token ids, token files, chunked encoding and packing against the tokenizer itself."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from evpanel.llm import token_files
from evpanel.llm.chunk_encoding import encode_documents
from evpanel.llm.packing import PackingSetup, best_fit, crossover, pack_documents
from evpanel.llm.token_files import encode_codes, read_codes, read_token_files, write_token_files
from evpanel.session import scratch_path

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

TEXTS = [
    None, "", " ", "  a  b ", "a b <|endoftext|> c", "\n \n", "é　  x y", "A\x1cb don't DON'T 12 345",
    "İstanbul ΑΣ. <|ENDOFTEXT|>", "x\x00 y", "\n\n  deep\n  indent", "日本語" * 300, "word " * 5000,
    *["A passage that several documents share, long enough for chunks to repeat. " * 9 + str(n) for n in range(4)],
]


@pytest.fixture()
def docs(spark):
    rows = [(n, t, "clash") for n, t in enumerate(TEXTS)] + [(1, "", "clash"), (None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def wanted(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, dtype="<u4").tolist()


def test_single_ids_are_read_without_decoding():
    ids = np.random.default_rng(0).integers(0, 1 << 20, 4000).astype(np.uint32)
    ids[:3000] %= 300
    block, at = encode_codes(ids), np.arange(0, 4000, 7)
    assert (read_codes(block) == ids).all()
    assert (read_codes(block, at) == ids[at]).all()
    assert len(read_codes(encode_codes(ids[:0]))) == 0


def test_token_files_round_trip_in_id_order(spark, docs):
    path = scratch_path(spark, "test-token-files")
    write_token_files(docs, path, BYTES, 2)
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, *range(1, len(TEXTS))]
    start = 0
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        assert unpack(row.ids) == [*wanted(BYTES, text), 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(row.ids) // 4, crc32(row.ids))
        start += row.n_tokens


def test_single_ids_are_read_from_the_files(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_FILE", 7)
    path = scratch_path(spark, "test-token-places")
    write_token_files(docs, path, BYTES, 2)
    assert spark.read.parquet(path).select("file", "block").distinct().count() > 4
    ids = [i for r in read_token_files(spark, path).orderBy("start").collect() for i in unpack(r.ids)]
    places = [0, 0, *range(3, len(ids), 41), len(ids) - 1]
    found = token_files.tokens_at(spark, path, [*places, -1, len(ids)]).collect()
    assert sorted(tuple(r) for r in found) == [(p, ids[p]) for p in sorted(set(places))]
    assert token_files.tokens_at(spark, path, []).count() == 0


def test_chunks_give_the_ids_of_the_whole_text(docs):
    for row in encode_documents(docs, BYTES).collect():
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert unpack(row.ids) == wanted(BYTES, text)
        assert row.decoded == text


def test_packing_places_every_id_once(docs):
    rows = pack_documents(docs, WORDS, 0, PackingSetup(capacity=256, problem=8), folds=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.start, row.piece, unpack(row.ids)))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, parts in pieces.items():
        text = "no id" if doc_id is None else TEXTS[doc_id]
        ids = [i for _, _, part in sorted(parts) for i in part]
        assert ids == [*wanted(WORDS, text), 0] * (2 if doc_id == 1 else 1)
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == np.cumsum([0, *(n for _, n in spans)]).tolist()[:-1]
        assert sum(n for _, n in spans) <= 256


def test_crossover_keeps_every_piece_within_capacity():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 90, 200)
    # the mother's pieces stand alone, the father is packed tightly
    mother, father = np.arange(200), best_fit(lengths, np.full(200, -1), 100)
    assert np.bincount(father, weights=lengths).max() <= 100
    child = crossover(lengths, mother, father, 100, rng)
    assert (child >= 0).all() and np.bincount(child, weights=lengths).max() <= 100
    assert len(np.unique(father)) <= len(np.unique(child)) < 200


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = scratch_path(spark, "test-token-files")
    write_token_files(none, path, BYTES, 2)
    assert read_token_files(spark, path).count() == 0
    assert encode_documents(none, BYTES).count() == 0
    assert pack_documents(none, WORDS, 0, folds=True).count() == 0
