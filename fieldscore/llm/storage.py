"""Where corpus jobs keep intermediate tables and files.

Everything goes below the session's ``spark.checkpoint.dir``, which every
executor can reach, so a lost executor never takes the only copy with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscore.sources.io import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of this run's own; it is created by the first write."""
    return f"{shared_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor depend on its executors."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or as an absolute path."""
    return fs.FileSystem.from_uri(folder)


def row_key(*columns: str) -> list:
    """96 bits that stand for a row's content; unlike an id they are never null."""
    return [F.xxhash64(*columns).alias("_key"), F.hash(*columns).alias("_key2")]


def only_chosen(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose id and text are in ``chosen`` (columns ``_key``, ``_key2``).

    Of rows repeated with the same id and text, one stays. The columns of ``docs`` come back unchanged.
    """
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), *row_key(id_col, text_col))
    first = "row_number() over (partition by _key, _key2 order by _key)"
    return (
        packed.join(chosen.select("_key", "_key2").distinct(), ["_key", "_key2"], "left_semi")
        .withColumn("_nth", F.expr(first))
        .where("_nth = 1")
        .select("_row.*")
    )


def slices(batches: Iterator[pa.RecordBatch], text_col: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text, or one text if that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, text_col: str) -> list[str]:
    """The texts of a batch; null reads as empty."""
    return [t or "" for t in batch.column(text_col).to_pylist()]


def by_slices(column: pa.Array, compute: Callable[[list[str]], pa.Array]) -> pa.Array:
    """``compute`` over a column of texts, a few megabytes at a time."""
    batch = pa.record_batch([column], ["text"])
    parts = [compute(texts_of(part, "text")) for part in slices(iter([batch]), "text")]
    return pa.concat_arrays(parts) if parts else compute([])
