"""Jobs over a folder of tables: one document operator each, on whole tables.

Every function takes a session and the folder that holds ``documents.parquet``
(and ``labels.parquet``, ``embeddings.parquet`` where needed) and returns one
row per document, piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evpanel.llm import (
    chunk_encoding,
    host_rules,
    language_mixture,
    line_quality,
    near_duplicates,
    packing,
    passages,
    piece_encoding,
    sharding,
    token_files,
    vector_search,
)
from evpanel.session import scratch_path

SHARDS = 8
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_PIECE = 0
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(key: str, folds: int) -> Column:
    """Fold of a row: crc32 of its id written as text, modulo the fold count."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to eight equal shards by id, and say where each would
    go if a ninth were added."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    grown = sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).cast("int")
    return sharding.assign_shards(rows, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard")
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(
        documents(spark, folder), path, tokenizer_path(BYTE_LEVEL_TOKENIZER), END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, path, with_ids=False)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the text."""
    return _digests(chunk_encoding.encode_documents(documents(spark, folder), tokenizer_path(BYTE_LEVEL_TOKENIZER)))


def _digests(coded: DataFrame) -> DataFrame:
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into subword pieces and decode them; digests of the
    ids and of the text."""
    coded = piece_encoding.encode_pieces(documents(spark, folder), tokenizer_path(PIECE_MODEL))
    return _digests(coded)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the rules keep it."""
    judged = host_rules.apply_rules(documents(spark, folder))
    return judged.select("record.doc_id", "counts.*", "base_failed", "kept", "host_failure")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from two folds of three."""
    docs = documents(spark, folder)
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = language_mixture.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_mixture.identify(docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose three-word shingles agree to 85 per cent."""
    return near_duplicates.near_duplicates(documents(spark, folder), near_duplicates.Similarity(words=3, percent=85))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that stand in an earlier place."""
    cleaned = passages.remove_repeated_passages(documents(spark, folder))
    return cleaned.select("record.doc_id", "text", "n_removed")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in sequences of 2,048 tokens."""
    packed = packing.pack_documents(
        documents(spark, folder), tokenizer_path(WORD_TOKENIZER), END_OF_PIECE, folds=True
    )
    return packed.drop("ids")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds of five."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").cast("int").alias("label"))
    known = labels.filter(fold("doc_id", 5) != 0).withColumnRenamed("doc_id", "id")
    model = line_quality.train(docs.select(F.col("doc_id").alias("id"), "text"), known)
    scored = docs.select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        line_quality.quality(docs["text"], model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
