"""Exact deduplication by content-defined chunk recipes.

Each text is cut into chunks where its own content says so, which makes equal
passages give equal chunks wherever they stand. Distinct chunks get compact
identifiers, and a text becomes its recipe: the ordered list of its chunks'
identifiers. Texts are equal when their recipes are. Only digests and
identifiers are shuffled; long texts are read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscore.llm.storage import only_chosen, row_key, saved

#: A chunk ends after a line break, or a full stop and space, that follows at least
#: 1,000 characters; text without such a place is cut every 8,000 characters.
CHUNK = r"(?s).{1000,8000}?(?:\n|\. )|.{1,8000}"


def chunk_recipes(docs: DataFrame, id_col: str, text_col: str, chunk: str = CHUNK) -> DataFrame:
    """One row per document: ``row`` (unique), ``id``, ``text_sha256``, ``recipe`` (array of chunk identifiers),
    and the key by which the document can be found again. Null text counts as empty and has an empty recipe."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.sha2(text.cast("binary"), 256).alias("text_sha256"),
        F.transform(
            F.regexp_extract_all(text, F.lit(chunk), F.lit(0)),
            lambda c: F.unhex(F.sha2(c.cast("binary"), 256)),
        ).alias("digests"),
        *row_key(id_col, text_col),
    )
    read = saved(read, "chunk-digests")
    uses = read.select("row", F.posexplode("digests").alias("place", "digest"))
    # A SHA-256 digest verifies a chunk's content; the identifier is a short name for it.
    chunks = saved(uses.select("digest").distinct().withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    recipes = (
        uses.join(chunks, "digest")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "chunk"))).alias("parts"))
        .select("row", F.col("parts.chunk").alias("recipe"))
    )
    none = F.array().cast("array<bigint>")
    return read.drop("digests").join(recipes, "row", "left").withColumn("recipe", F.coalesce("recipe", none))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents are exact copies, and which row of each group of copies stays.

    One row per input row: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``_key``, ``_key2``.
    The row with the largest id stays; null ids rank lowest, and of rows that tie exactly one stays.
    Null and empty texts are equal. An empty table gives an empty result; other columns are ignored.
    """
    rows = saved(chunk_recipes(docs, id_col, text_col), "recipes")
    same = ["recipe", "text_sha256"]  # the digest of the whole text confirms what the recipes say
    groups = rows.groupBy(*same).agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size"))
    return rows.join(groups, same).select(
        "id",
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
        "_key",
        "_key2",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in :func:`exact_duplicates`."""
    return only_chosen(docs, exact_duplicates(docs, id_col, text_col).where("kept"), id_col, text_col)
