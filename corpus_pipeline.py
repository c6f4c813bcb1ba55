"""A document collection made ready for training, in five stages.

Every stage is a function of (spark, docs, folder of tables) and works on what
the one before it kept. ``run`` applies them in turn; each result is written as
Parquet to shared storage and read back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from evpanel.llm import host_rules, language_mixture, near_duplicates, packing, passages
from evpanel.llm.jobs import END_OF_PIECE, WORD_TOKENIZER, documents, tokenizer_path
from evpanel.llm.staging import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or whose host does."""
    return host_rules.apply_rules(docs).filter("kept").select("record.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those that are too unlikely in every
    language that the labels name."""
    model = language_mixture.train(docs)
    if not model.languages:
        return docs
    found = docs.select(F.struct(*docs.columns).alias("record"), language_mixture.identify(docs["text"], model).alias("found"))
    return found.filter("found.known").select("record.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest
    id. Of rows that repeat id and text, one stays; different texts under one id are
    documents of their own."""
    groups = near_duplicates.document_groups(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("first")
    kept = groups.groupBy("group").agg(first).select("first.doc_id", "first.text_hash").distinct().alias("kept")
    record = F.struct(*docs.columns).alias("record")
    rows = docs.select(record, docs["doc_id"].alias("key"), F.xxhash64("text").alias("hash"))
    same = F.col("key").eqNullSafe(F.col("kept.doc_id")) & (F.col("hash") == F.col("kept.text_hash"))
    nth = F.row_number().over(Window.partitionBy("key", "hash").orderBy(F.xxhash64("record")))
    return rows.join(kept, same, "left_semi").withColumn("nth", nth).filter("nth = 1").select("record.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds. Texts change, and n_chars
    with them; documents of which nothing is left go."""
    cleaned = passages.remove_repeated_passages(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [new.get(c, F.col("record")[c]).alias(c) for c in docs.columns]
    return cleaned.filter((F.col("n_removed") == 0) | (F.trim("text") != "")).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining texts into sequences of 2,048 token ids."""
    return packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_OF_PIECE, folds=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
