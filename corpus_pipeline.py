"""Turn raw documents into packed training sequences, stage by stage.

Every stage is written as Parquet and read again by the next one, so a lost executor repeats little.
All stages but the last return documents (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.llm import language_id, packing, quality, simhash_near_dups, suffix_dedup
from staykit.llm.queries import tokenizer_path
from staykit.session import shared_dir


def keep_good_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not look like prose."""
    return quality.judge(docs, keep=docs.columns).where("kept").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language, and name the language of those without a label."""
    found = language_id.identify(docs, docs).where("not rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    A document without an id counts as one with a large id made from its text. Repeated rows are kept once.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    keyed = docs.withColumn("key", F.coalesce("doc_id", made))
    groups = simhash_near_dups.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"), words=3, radius=3)
    stays = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(stays, "key", "left_semi").dropDuplicates(["key", "text"]).select(*docs.columns)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur more than once; characters cut in two go as a whole."""
    left = suffix_dedup.remove_repeated_bytes(docs)
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit("")))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences of 1,024 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality_rules", keep_good_prose),
    ("language_id", keep_known_languages),
    ("simhash_near_dups", drop_near_copies),
    ("suffix_array_dedup", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; what each one leaves lies in the session's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
