"""Large CSV files cut into pieces of whole records, so that many tasks parse one file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORDS_PER_PIECE = 4096


def _text(lines: Column) -> Column:
    """The text of lines collected as (block, at, value), in their order in the file."""
    return F.array_join(F.transform(F.sort_array(lines), lambda line: line["value"]), "\n")


def csv_pieces(spark: SparkSession, path: str, records: int = RECORDS_PER_PIECE) -> DataFrame:
    """The CSV files at ``path`` as ``content``: pieces of about ``records`` whole records, each below its file's header.

    Spark reads a large file in blocks, and a block may begin inside a quoted field. A line begins a record if an even
    number of quotes precedes it in its file: that number is a running count within the block plus the totals of the blocks
    before. A record that crosses into later blocks stays with the piece that it begins in. Quotes inside a field must be
    doubled and the field quoted, as CSV writers do. Files that hold only a header, or nothing, give no piece.
    """
    block = ["file", "block"]
    in_block = Window.partitionBy(*block).orderBy("at")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = (
        spark.read.text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            "value",
            quotes.alias("quotes"),
        )
        .withColumn("odd", (F.sum("quotes").over(in_block) - F.col("quotes")) % 2)
        # Records begun so far in the block, if the block begins outside and if it begins inside a quoted field.
        .withColumn("begun", F.array(*[F.count_if(F.col("odd") == odd).over(in_block) for odd in (0, 1)]))
    )
    first = (F.col("block") == 0) & (F.col("begun")[0] == 1)
    line = F.struct("block", "at", "value")

    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy(*block)
        .agg(
            F.sum("quotes").alias("quotes"),
            F.max(F.col("begun")[0]).alias("outside"),
            F.max(F.col("begun")[1]).alias("inside"),
            _text(F.collect_list(F.when(first, line))).alias("header"),
        )
        .withColumn("odd_start", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
        .withColumn("n_begun", F.when(F.col("odd_start") == 0, F.col("outside")).otherwise(F.col("inside")))
        # Where the record began that the block's first lines may still belong to.
        .withColumn("open", F.last(F.when(F.col("n_begun") > 0, F.struct("block", F.col("n_begun").alias("nth"))), True).over(before))
        .withColumn("header", F.first("header").over(in_file))
    )
    nth = F.col("begun")[F.col("odd_start").cast("int")]
    return (
        lines.join(blocks.select(*block, "odd_start", "open"), block)
        .where(~first)
        .withColumn("record", F.when(nth > 0, F.struct("block", nth.alias("nth"))).otherwise(F.col("open")))
        .groupBy("file", F.col("record.block").alias("block"), F.floor(F.col("record.nth") / records).alias("piece"))
        .agg(_text(F.collect_list(line)).alias("records"))
        .join(blocks.select(*block, "header"), block)
        .select(F.concat_ws("\n", "header", "records").alias("content"))
    )
