"""The document jobs and the pipeline's stages on small tables with odd rows:
columns, types, row counts, and what each stage decides. Texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline as pipeline
from evpanel.llm import jobs
from evpanel.llm.packing import PackingSetup, best_fit, evolve

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"aa": "abcdefgh", "bb": "hijklmno"}


def prose(rng: random.Random, lang: str, words: int) -> str:
    out = ["".join(rng.choices(LETTERS[lang], k=rng.randint(3, 7))) for _ in range(words)]
    return " ".join(w + "." if n % 9 == 8 else w for n, w in enumerate(out))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(31)
    out = [(n, prose(rng, "aa" if n % 2 else "bb", 120), "aa" if n % 2 else "bb", f"host{n % 3}") for n in range(60)]
    copy = out[7][1]
    odd = [(100, None, None, None), (101, "", "aa", "host1"), (102, "word " * 3000, "aa", "host1"), (103, copy, "aa", "host2"), (103, copy, "aa", "host2"), (103, prose(rng, "aa", 90), "aa", "host2"), (None, prose(rng, "bb", 90), None, "host0")]
    return [(*r, len(r[1]) if r[1] is not None else None) for r in out + odd]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, int(n % 4 > 0), 0) for n in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    vectors = [(n, [float(n % 7), 1.0, float(n % 5)]) for n in range(120)] + [(200, None), (250, [0.0] * 3)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "embeddings"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


#: Columns and types of each job, and rows for the 67 documents (None: by its own count).
JOBS = {
    jobs.document_shards: ("doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int", 67),
    jobs.token_file_index: ("doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint", 67),
    jobs.encoded_documents: ("doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", 67),
    jobs.piece_encoded_documents: ("doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", 67),
    jobs.unrepeated_texts: ("doc_id bigint, text string, n_removed int", 67),
    jobs.packed_sequences: ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint", None),
    jobs.near_duplicate_groups: ("doc_id bigint, n_shingles bigint, component_id bigint, kept boolean", 64),
    jobs.similar_vectors: ("query_id bigint, rank int, vec_id bigint, score double", 15),
    jobs.document_quality: ("doc_id bigint, held_out boolean, score double, predicted int", 67),
    jobs.document_rules: ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean", 67),
    jobs.document_languages: ("doc_id bigint, held_out boolean, lang_pred string, score double", 67),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_columns_and_rows(spark, folder, empty, job):
    columns, count = JOBS[job]
    found = job(spark, folder)
    types = dict(found.dtypes)
    assert {c.split()[0]: types.get(c.split()[0]) for c in columns.split(", ")} == dict(c.split() for c in columns.split(", "))
    assert count in (None, found.count())
    assert job(spark, empty).count() == 0


def test_stages_keep_columns_and_clean_documents(spark, folder, empty):
    docs, nothing, seen = jobs.documents(spark, folder), jobs.documents(spark, empty), {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.staged(stage(spark, docs, folder), "test")
        nothing = pipeline.staged(stage(spark, nothing, empty), "test")
        assert nothing.count() == 0
        seen[name] = docs
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    texts = {name: [(r.doc_id, r.text) for r in rows.collect()] for name, rows in seen.items() if name != "packing"}
    ids = lambda name: sorted((i for i, _ in texts[name]), key=str)
    clean = [*range(60)]
    assert ids("quality rules") == sorted([*clean, 103, 103, 103, None], key=str)
    assert ids("language") == ids("quality rules")
    assert ids("near duplicates") == sorted([*clean, 103, None], key=str)  # its other text is no copy
    assert len(texts["repeated passages"]) == 62
    assert {r.doc_id for r in seen["packing"].collect()} == {*clean, 103, None}


def test_texts_in_no_labelled_language_go(spark, rows):
    rng = random.Random(33)
    strange = {"russian": "абвгдежзик", "greek": "αβγδεζηθ", "latin": "qrstuvwxyz"}
    foreign = [(500 + n, " ".join("".join(rng.choices(letters, k=5)) for _ in range(80)), None, "host0", 480) for n, letters in enumerate(strange.values())]
    mixed = (600, prose(rng, "aa", 60) + " " + prose(rng, "bb", 60), None, "host0", 700)
    docs = spark.createDataFrame([*rows[:60], *foreign, mixed], SCHEMA)
    kept = {r.doc_id for r in pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(60), 600}


def test_crossover_beats_best_fit():
    rng = np.random.default_rng(3)
    lengths = rng.integers(400, 1000, size=60)
    plain = best_fit(lengths, np.full(60, -1), 2048)
    found = evolve(lengths, [], PackingSetup(offspring=60), [1, 3])[0]
    assert np.bincount(found, weights=lengths).max() <= 2048
    assert found.max() < plain.max()
