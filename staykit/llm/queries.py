"""Ready-to-run jobs over the tables `documents`, `labels`, `pages`, `conversations` and `embeddings` of a folder.

Each takes (spark, folder) and covers its whole table with production settings. Texts are reported by
digests, so that results of different runs can be compared without the texts themselves.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.llm import bpe, chat, filter_audit, language_id, packing, quality, simhash_near_dups, substring_dedup, suffix_dedup, vector_codes, wrappers

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def hex_digits(fingerprint: str) -> Column:
    """A 64-bit fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def held_out() -> Column:
    """A fixed quarter of the documents that no model learns from, so that models can be tested."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of 1,024 tokens, with the checksum of its ids."""
    pieces = packing.pack(documents(spark, folder), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models of the labelled documents that are not held out."""
    docs = documents(spark, folder)
    found = language_id.identify(docs.select("doc_id", "text"), docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that the corpus has more than once."""
    found = suffix_dedup.remove_repeated_bytes(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    encoded = bpe.encode(documents(spark, folder).select("doc_id", "text"), tokenizer_path()).select("doc_id", "ids")
    decoded = bpe.decode(encoded, tokenizer_path())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.decimal_digest("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    found = simhash_near_dups.near_duplicates(documents(spark, folder), words=3, radius=3)
    return found.select("doc_id", hex_digits("fingerprint").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that show broken text, and whether each document is kept."""
    return quality.judge(documents(spark, folder), keep=["doc_id"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 35 words that the corpus has more than once."""
    found = substring_dedup.remove_repeated_words(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def speaker_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once from each speaker's side."""
    return chat.rotate(spark.read.parquet(f"{folder}/conversations.parquet"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook entries, with its error and that of all embeddings with its label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    coded, books = vector_codes.compress(vectors, "vec_id", "embedding", keep=["vec_id", "label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_errors(coded).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five common filters remove from each source, in all 120 orders."""
    docs = documents(spark, folder).withColumn("source", F.coalesce("source", F.lit("")))
    return filter_audit.audit(filter_audit.failure_counts(docs, spark.read.parquet(f"{folder}/labels.parquet")))
