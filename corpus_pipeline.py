"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents and the folder of tables, and returns a DataFrame that is written
out before the next stage reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldscore.llm.decontamination import drop_contaminated
from fieldscore.llm.exact_dedup import drop_exact_duplicates
from fieldscore.llm.language_spans import keep_identified
from fieldscore.llm.ngram_join import drop_near_duplicates
from fieldscore.llm.piece_transducer import encode_documents
from fieldscore.llm.queries import tokenizer_file
from fieldscore.llm.storage import saved


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each class of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn what is left into token ids."""
    pieces = encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), keep_words=False)
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", identify_language),
    ("copies", remove_copies),
    ("near-copies", remove_near_copies),
    ("benchmark", remove_benchmark_text),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
