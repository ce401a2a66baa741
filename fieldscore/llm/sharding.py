"""Cutting a corpus into contiguous shards of nearly equal size in bytes.

Rows are put in one global order. Each partition reports its total, prefix sums
over those few totals give every partition its base, and a running sum inside
the partition gives each row its place in the corpus. Shards are cut at equal
targets of that global running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscore.llm.storage import saved


def partition_bases(totals: DataFrame, order: str, *sums: str) -> DataFrame:
    """``totals`` (one small row per partition) with ``base_<column>``: the sum over all partitions before."""
    before = f"over (order by {order} rows between unbounded preceding and 1 preceding)"
    return totals.select("*", *(F.expr(f"coalesce(sum({c}) {before}, 0)").alias(f"base_{c}") for c in sums))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition's number and, for each row, the bytes and rows before it in the partition."""
    part, size_before, rows_before = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        ends = size_before + np.cumsum(sizes)
        added = (np.full(len(sizes), part), ends - sizes, rows_before + np.arange(len(sizes)))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(a, pa.int64()) for a in added)],
            names=[*batch.schema.names, "part", "size_before", "rows_before"],
        )
        if len(sizes):
            size_before, rows_before = int(ends[-1]), rows_before + len(sizes)


def assign_shards(rows: DataFrame, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``rows`` has a column ``size`` (long, positive) and should be narrow: it is sorted by ``order``.
    A row belongs to the shard in which its middle byte falls, so shard sizes differ from the target by
    at most about one row. Rows that tie in ``order`` are interchangeable. An empty table gives an empty result.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    placed = saved(
        ordered.mapInArrow(_numbered, f"{schema}, part bigint, size_before bigint, rows_before bigint"), "placed"
    )
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    bases = partition_bases(totals, "part", "bytes", "rows")
    whole = totals.agg(F.sum("bytes").alias("all_bytes"))  # one row
    middle = "(base_bytes + size_before + size / 2) / all_bytes"
    cut = (
        placed.join(bases.crossJoin(F.broadcast(whole)), "part")
        .withColumn("shard", F.expr(f"least(cast({middle} * {shards} as int), {shards - 1})"))
        .withColumn("_place", F.expr("base_rows + rows_before"))
    )
    firsts = cut.groupBy("shard").agg(F.min("_place").alias("_first"))  # one row per shard
    return cut.join(F.broadcast(firsts), "shard").select(
        *rows.columns, "shard", (F.col("_place") - F.col("_first")).alias("slot")
    )


def shard_documents(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Shard documents by the UTF-8 bytes of their text plus one separator byte; a null text has none.

    Columns: ``id``, ``size``, ``text_crc32``, ``shard``, ``slot``. Documents are ordered by a hash of
    their text, then by id: sources mix evenly, and copies of a text stay side by side, parted only where a
    cut falls among them. Null ids come first.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("mix"),
    )
    return assign_shards(rows, ["mix", "text_crc32", "size", "id"], shards).drop("mix")
