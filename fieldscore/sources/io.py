"""Sources and sinks: landed CSV exports, codebooks, and the published zones.

Published outputs live under one root:

- ``raw/<table>``: the exported rows before any cleaning, per cohort and run date;
- ``validate/<table>``: review tables, per cohort and run date;
- ``processed/<table>``: dated history of results, per cohort and run date;
- ``realtime/<table>``: the latest result per cohort.

Every write replaces only the partitions it produces (dynamic partition
overwrite), so rerunning a day, or republishing after a retry, is idempotent.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import json
import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fieldscore.operators.labels import normalise_codebook
from fieldscore.sources.csv_pieces import csv_pieces
from fieldscore.sources.tables import INSTANCE_ID, SUBMISSION_KEY

RUN_DATE_ZONE = "Asia/Ho_Chi_Minh"

# pandas' default missing-value tokens, which the exports use for blanks.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Export headers whose columns have other names in the tables.
EXPORT_HEADERS = {
    "SubmissionDate": "submission_date",
    "KEY": "submission_key",
    "instanceID": "instance_id",
    "instanceName": "instance_name",
    "location-Latitude": "location_latitude",
    "location-Longitude": "location_longitude",
    "location-Altitude": "location_altitude",
    "location-Accuracy": "location_accuracy",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def run_date_today(zone: str = RUN_DATE_ZONE) -> dt.date:
    """Today's date where the survey team works."""
    return dt.datetime.now(ZoneInfo(zone)).date()


def output_root(spark: SparkSession) -> str:
    """Where published zones go: ``fieldscore.output.root`` if set, else beside the
    session's checkpoint folder (a shared folder on a cluster)."""
    root = spark.conf.get("fieldscore.output.root", None)
    if root:
        return root
    return os.path.join(shared_dir(spark), "fieldscore-output")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, read from ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a fresh folder of its own; a
    cluster session must name a shared folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if d:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(d)
        return d
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="fieldscore-"))
    # Spark checkpoints into a folder of its own below the one it was given.
    return os.path.dirname(context.getCheckpointDir()).removeprefix("file:")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one run of ``name``."""
    return os.path.join(output_root(spark), name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` into the shared folder and read it back, so that several later steps neither compute it again nor
    depend on the executors that did. Rows equal in the columns ``by`` are laid together, large groups in several files."""
    path = os.path.join(shared_dir(df.sparkSession), "stages", f"{name}-{uuid.uuid4().hex}")
    (df.hint("rebalance", *by) if by else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _publications(spark: SparkSession) -> str:
    return os.path.join(output_root(spark), "publications")


def announce(published: DataFrame, name: str, path: str) -> None:
    """Record under ``name`` that a complete result now lies at ``path``.

    Every run publishes into a folder of its own. Readers look the newest one up by name, so they never see a
    half-written result, a cohort that has emptied, or files that vanish while they read.
    """
    spark = published.sparkSession
    spark.range(1, numPartitions=1).select(
        F.lit(name).alias("name"),
        F.lit(path).alias("path"),
        F.lit(published.schema.json()).alias("columns"),
        F.current_timestamp().alias("published_at"),
    ).write.mode("append").parquet(_publications(spark))


def latest_published(spark: SparkSession, name: str) -> DataFrame:
    """The newest complete result published under ``name``."""
    newest = F.max_by(F.struct("path", "columns"), "published_at").alias("newest")
    found = spark.read.parquet(_publications(spark)).where(F.col("name") == name).agg(newest).first().newest
    if found is None:
        raise LookupError(f"nothing has been published as {name}")
    return spark.read.schema(StructType.fromJson(json.loads(found.columns))).parquet(found.path)


# ---------------------------------------------------------------- sources
def export_texts(files: DataFrame, schema: StructType, key: str | None = SUBMISSION_KEY) -> DataFrame:
    """Every record of the export files, given one whole CSV file per row in ``content``, with its fields as text.

    Each file's own header decides which field is which, since column order and columns differ between files. Fields
    that a file lacks are null, unknown ones are left out. Columns of ``files`` that ``schema`` names too, such as the time
    of the export, are copied to every record. Old form versions may lack the column ``key``; the instance id then takes its
    place, since the survey server gives both the same value. A file with neither is refused, unless ``key`` is None.

    Files are dealt out evenly first, for a table may hold many large ones in one block.
    """
    copied = [f for f in schema.fields if f.name in files.columns]
    names = [f.name for f in schema.fields if f.name not in files.columns]
    arrow_text = pa.schema([(n, pa.string()) for n in names])

    def interviews(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                header, lines = _records(batch.column("content")[i].as_py())
                header = [EXPORT_HEADERS.get(h, h) for h in header]
                source = {n: n for n in names}
                if header and key is not None and key not in header:
                    if INSTANCE_ID not in header:
                        raise ValueError(f"an export has no {key} column; its columns are {header}")
                    source[key] = INSTANCE_ID
                places = [header.index(source[n]) if source[n] in header else None for n in names]
                while rows := list(itertools.islice(lines, 5000)):
                    rows = [r for r in rows if r]
                    columns = [[r[p] if p is not None and p < len(r) else None for r in rows] for p in places]
                    same = [pa.repeat(batch.column(f.name)[i], len(rows)) for f in copied]
                    text = pa.record_batch([pa.array(c, pa.string()) for c in columns], arrow_text)
                    yield pa.RecordBatch.from_arrays([*same, *text.columns], [*(f.name for f in copied), *names])

    fields = StructType([*copied, *(StructField(n, StringType()) for n in names)])
    dealt = files.select("content", *[f.name for f in copied]).repartition(_parts(files.sparkSession))
    return dealt.mapInArrow(interviews, fields)


def _parts(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _records(content: str | None) -> tuple[list[str], Iterator[list[str]]]:
    """The header of a CSV file and an iterator over its other records."""
    csv.field_size_limit(1 << 30)
    lines = csv.reader(io.StringIO((content or "").lstrip("\ufeff"), newline=""))
    return next(lines, []), lines


def _present(column: str) -> str:
    """SQL for a field's text, null if it is blank or stands for a missing value."""
    return f"CASE WHEN `{column}` NOT IN ({', '.join(f"'{t}'" for t in NA_TOKENS)}) THEN `{column}` END"


def parse_exports(files: DataFrame, schema: StructType, key: str = SUBMISSION_KEY) -> DataFrame:
    """Interviews from export files, typed as ``schema`` says; see ``export_texts``.

    Blanks and missing-value tokens become null, and so do values that do not fit the declared type.
    """
    typed = [
        f"`{f.name}`" if f.name in files.columns else f"try_cast({_present(f.name)} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema.fields
    ]
    return export_texts(files, schema, key).selectExpr(*typed)


def audit_exports(files: DataFrame, schema: StructType) -> DataFrame:
    """What is wrong with each export file (``file_name``, ``content``): one row per column with a problem.

    ``absent``: a column of ``schema`` that the header lacks; ``new``: one that it has besides; both with the file's number
    of records. ``unreadable``: a number column with text that is no number, with the number of such fields.
    """
    shown = {name: header for header, name in EXPORT_HEADERS.items()}
    expected = [shown.get(f.name, f.name) for f in schema.fields]
    numbers = [f.name for f in schema.fields if isinstance(f.dataType, DoubleType)]

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_records(content)[0] for content in batch.column("content").to_pylist()]
            yield pa.record_batch([batch.column("file_name"), pa.array(found, pa.list_(pa.string()))], ["file_name", "header"])

    header = files.select("file_name", "content").mapInArrow(headers, "file_name string, header array<string>")
    wanted = F.array(*map(F.lit, expected))

    def problem(kind: str, columns: Column) -> Column:
        return F.transform(columns, lambda c: F.struct(c.alias("column_name"), F.lit(kind).alias("problem")))

    named = header.select("file_name", F.explode(F.concat(
        problem("absent", F.array_except(wanted, "header")), problem("new", F.array_except("header", wanted))
    )).alias("p"))
    texts = export_texts(files, StructType([StructField("file_name", StringType()), *schema.fields]), None)
    unreadable = [F.expr(f"count_if({_present(n)} IS NOT NULL AND try_cast(`{n}` AS DOUBLE) IS NULL)").alias(n) for n in numbers]
    counts = stored(texts.groupBy("file_name").agg(F.count("*").alias("n_records"), *unreadable), "export-audit")
    fields = F.array(*[F.struct(F.lit(shown.get(n, n)).alias("column_name"), F.col(f"`{n}`").alias("n")) for n in numbers])
    return (
        named.join(counts.select("file_name", "n_records"), "file_name", "left")
        .select("file_name", "p.column_name", "p.problem", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"))
        .union(
            counts.select("file_name", F.explode(F.filter(fields, lambda f: f["n"] > 0)).alias("f"))
            .select("file_name", "f.column_name", F.lit("unreadable"), "f.n")
        )
    )


def read_submissions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Interviews from the CSV export files at ``path``; many tasks share a large file."""
    return parse_exports(csv_pieces(spark, path), schema)


def read_codebook(spark: SparkSession, path: str, dialect: str, fmt: str = "parquet") -> DataFrame:
    """A codebook in either header dialect as ``variable, choice_list, value, label``."""
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, escape='"')
    else:
        raw = spark.read.format(fmt).load(path)
    return normalise_codebook(raw, dialect)


# ---------------------------------------------------------------- sinks
def write_csv(df: DataFrame, path: str) -> None:
    """Header-first CSV files where null and empty text both print as nothing."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_back_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by ``write_csv`` with its schema; empty fields read as null."""
    return spark.read.csv(path, header=True, escape='"', schema=schema, multiLine=True)


def _partitioned_write(df: DataFrame, path: str, partition_cols: Sequence[str], together: bool = False) -> None:
    """Dynamic partition overwrite, after a rebalance on the partition columns.

    Without it every task writes a small file into every cohort folder it sees.
    The rebalance hint lets adaptive execution gather each cohort into few
    files while still splitting a cohort too large for one task. Rows that lie
    ``together`` by cohort need none.
    """
    (
        (df if together else df.hint("rebalance", *partition_cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _together(jobs) -> None:
    """Run independent write jobs at the same time; file commits, not compute, bound small writes."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        for f in [pool.submit(job) for job in jobs]:
            f.result()


def write_by_month(df: DataFrame, path: str, day: str) -> None:
    """Write rows into one folder per month of the date column ``day``, which readers may then skip."""
    month = F.date_format(day, "yyyy-MM")
    _partitioned_write(df.withColumn("month", month), path, ["month"])


def with_run_date(df: DataFrame, run_date: dt.date) -> DataFrame:
    return df.withColumn("run_date", F.lit(run_date.isoformat()).cast("date"))


def archive_raw(df: DataFrame, root: str, cohort: Sequence[str], run_date: dt.date, name: str = "submissions") -> str:
    """Keep the rows as exported, non-consenting ones included, per cohort and run date."""
    path = os.path.join(root, "raw", name)
    _partitioned_write(with_run_date(df, run_date), path, [*cohort, "run_date"])
    return path


def publish_snapshot(df: DataFrame, root: str, name: str, cohort: Sequence[str], run_date: dt.date,
                     together: bool = False) -> tuple[str, str]:
    """Write one result twice: latest per cohort, and dated history per cohort and run date.

    The result is computed once: the history is made from the latest files, in which each cohort already lies together. They
    may hold cohorts of earlier runs too, which are left out.
    """
    latest = os.path.join(root, "realtime", name)
    history = os.path.join(root, "processed", name)
    _partitioned_write(df, latest, cohort, together)
    written = read_partitioned(df.sparkSession, latest, df)
    # Folder names tell empty text and null apart no more.
    own = df.select(*[F.nullif(F.col(c), F.lit("")).alias(f"_{c}") for c in cohort]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cohort]
    mine = written.join(F.broadcast(own), same, "left_semi")
    _partitioned_write(with_run_date(mine, run_date), history, [*cohort, "run_date"], together=True)
    return latest, history


def write_review_bundle(tables: dict[str, DataFrame], root: str, cohort: Sequence[str], run_date: dt.date,
                        prefix: str = "") -> dict[str, str]:
    """Publish review tables to the validate zone, per cohort and run date."""
    paths = {name: os.path.join(root, "validate", f"{prefix}{name}") for name in tables}
    _together([
        (lambda t=t, path=paths[name]: _partitioned_write(with_run_date(t, run_date), path, [*cohort, "run_date"]))
        for name, t in tables.items()
    ])
    return paths


def read_partitioned(spark: SparkSession, path: str, like: DataFrame, extra: Sequence[StructField] = ()) -> DataFrame:
    """Read a partitioned output with the schema of the frame that was written.

    Giving the schema keeps partition values as written (no type inference),
    and the columns come back in the original order.
    """
    schema = StructType(list(like.schema.fields) + list(extra))
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
