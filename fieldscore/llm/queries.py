"""Corpus jobs: functions of a session and a folder of tables that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscore.llm.archives import locate_records, read_records, write_archives
from fieldscore.llm.decontamination import benchmark_hits, is_contaminated
from fieldscore.llm.disclosure import KINDS, find_disclosures
from fieldscore.llm.exact_dedup import exact_duplicates
from fieldscore.llm.language_spans import language_of, train
from fieldscore.llm.near_vectors import near_vectors
from fieldscore.llm.ngram_join import ngram_join
from fieldscore.llm.piece_transducer import encode_documents
from fieldscore.llm.quality import classify_quality
from fieldscore.llm.sharding import shard_documents
from fieldscore.llm.token_files import read_token_index, write_token_files

END_OF_TEXT = 2  # token id written after each document


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from heuristics that vote on it."""
    return classify_quality(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size in bytes."""
    return shard_documents(documents(spark, folder), 16).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the terms that would reveal it."""
    found = find_disclosures(documents(spark, folder))

    def listed(spans: str) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    by_kind = F.sort_array(F.transform("terms", lambda t: F.struct(t["kind"], t["start"], t["end"])))
    return found.withColumn("terms", by_kind).select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(F.array_join(listed("spans"), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(listed("spans"), listed("terms")), ",").alias("spans"),
    )


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in binary token files, read back from them."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    store, manifest = write_token_files(documents(spark, folder), vocabulary, END_OF_TEXT)
    return read_token_index(spark, store, manifest).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; the model learns from three quarters of them, by a hash of their id."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = train(docs.where(~held_out), "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each group stays."""
    return exact_duplicates(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    return encode_documents(documents(spark, folder), tokenizer_file("piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words are benchmark passages, and from which items."""
    found = benchmark_hits(spark.read.parquet(f"{folder}/benchmark.parquet"), F.col("text"))
    scanned = documents(spark, folder).select("doc_id", found.alias("found"))
    return scanned.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to archives, equal payloads once, and every record read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    store, packages = write_archives(pages)
    page = pages.schema["page_id"].dataType
    return read_records(store, locate_records(store, packages)).select(
        F.col("id").cast(page).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(page).alias("refers_to"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their 5-word sequences, and each document's links."""
    return ngram_join(documents(spark, folder)).select(F.col("id").alias("doc_id"), "class_id", "n_links", "n_texts")


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of the same label with a cosine of 0.98 or more: each one's links, and the group they lead to."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
