"""Sources and sinks round-trip through fresh folders."""

import csv
import datetime as dt
import os
import tempfile
import uuid
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldscore.operators import labels as L
from fieldscore.plans import queries as Q
from fieldscore.sources import io


def test_csv_round_trip_keeps_quotes_breaks_and_blanks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    # Made-up notes for the test, with a quote, a comma and a line break.
    df = spark.createDataFrame(
        [("a", 'said "hi", then\nleft', 1.5), ("b", None, None), ("c", "", 2.0)], "k string, note string, x double"
    )
    io.write_csv(df, path)
    back = io.read_back_csv(spark, path, df.schema)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("a", 'said "hi", then\nleft', 1.5), ("b", None, None), ("c", None, 2.0)]
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "null" not in text


def test_publish_snapshot_rerun_replaces_only_its_partitions(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    day = dt.date(2024, 5, 1)
    first = spark.createDataFrame([("A ", "Baseline", 1.0), ("B", "Midline", 2.0)], "project string, phase_pl string, s double")
    io.publish_snapshot(first, root, "t", ["project", "phase_pl"], day)
    second = spark.createDataFrame([("A ", "Baseline", 5.0)], "project string, phase_pl string, s double")
    latest, history = io.publish_snapshot(second, root, "t", ["project", "phase_pl"], day)
    got = sorted(tuple(r) for r in io.read_partitioned(spark, latest, first).collect())
    assert got == [("A ", "Baseline", 5.0), ("B", "Midline", 2.0)]
    assert spark.read.parquet(history).filter(F.col("project") == "A ").count() == 1


def test_codebook_dialects(spark):
    farmer = spark.createDataFrame([("v", "l", 1.0, "One ")], "original_name string, choice_labels string, value double, Label string")
    retailer = spark.createDataFrame([("v", "l", 1.0, "One")], "name string, choice_list string, value double, label string")
    a = L.normalise_codebook(farmer, "farmer").collect()[0]
    b = L.normalise_codebook(retailer, "retailer").collect()[0]
    assert tuple(a) == ("v", "l", 1.0, "One ") and tuple(b) == ("v", "l", 1.0, "One")


def test_conflicting_codebook_keys_are_rejected(spark):
    book = spark.createDataFrame(
        [("x", "c", 1.0, "One"), ("x", "c", 1.0, "One"), ("x", "c", 2.0, "Two"), ("x", "c", 2.0, "two "),
         ("x", "c", None, "Blank")],
        "variable string, choice_list string, value double, label string",
    )
    assert [tuple(r) for r in L.codebook_conflicts(book).collect()] == [("x", 2.0, 2, 2)]
    subs = spark.createDataFrame([("k1", 1.0), ("k2", 2.0), ("k3", None), ("k4", 7.0)], "submission_key string, x double")
    got = sorted(tuple(r) for r in L.decode_long(subs, "submission_key", ["x"], book).collect())
    assert got == [("k1", "x", 1.0, "One"), ("k2", "x", 2.0, None), ("k3", "x", None, "Blank"), ("k4", "x", 7.0, None)]


def test_read_submissions_csv_nulls_tokens_and_casts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="exp-"), "export.csv")
    with open(path, "w") as f:
        # A made-up two-row export.
        f.write('submission_key,consent,open_notes\n"uuid:1",1,"a ""quoted""\nnote"\n"uuid:2",NA,\n')
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    schema = StructType([StructField("submission_key", StringType()), StructField("consent", DoubleType()),
                         StructField("open_notes", StringType()), StructField("pts_bk", DoubleType())])
    got = sorted(tuple(r) for r in io.read_submissions(spark, path, schema).collect())
    assert got == [("uuid:1", 1.0, 'a "quoted"\nnote', None), ("uuid:2", None, None, None)]


def test_export_files_are_read_by_their_own_headers(spark):
    """Made-up exports: other column orders, an extra and a missing column, quotes, line breaks and blanks."""
    schema = StructType.fromDDL(
        "submission_key string, location_latitude double, open_notes string, consent double, exported_at timestamp")
    day = dt.datetime(2023, 1, 1)
    files = [
        (day, 'KEY,location-Latitude,open_notes,consent\r\na,1.5,"two\r\nlines, ""quoted""",1\r\nb,NA,NaN,\r\n'),
        (day, '"consent","new","open_notes","KEY"\n"0","x","","c"\n'),
        (day, "KEY,consent\n"),
        (day, ""),
        (day, None),
    ]
    df = io.parse_exports(spark.createDataFrame(files, "exported_at timestamp, content string"), schema)
    assert sorted((tuple(r) for r in df.collect()), key=lambda r: r[0]) == [
        ("a", 1.5, 'two\r\nlines, "quoted"', 1.0, day), ("b", None, None, None, day), ("c", None, None, 0.0, day)]


def test_export_without_a_key_is_refused(spark):
    schema = StructType.fromDDL("submission_key string, consent double")
    files = spark.createDataFrame([("consent\n1\n",)], "content string")
    with pytest.raises(Exception, match="no submission_key column"):
        io.parse_exports(files, schema).collect()


def test_export_without_a_key_is_read_by_its_instance_ids(spark):
    """Made-up exports: the second comes from a form version without the key column."""
    schema = StructType.fromDDL("submission_key string, instance_id string, consent double")
    files = [("KEY,instanceID,consent\na,a,1\n",), ("consent,instanceID\n0,b\n\n1,c\n",)]
    df = io.parse_exports(spark.createDataFrame(files, "content string"), schema)
    assert sorted(tuple(r) for r in df.collect()) == [("a", "a", 1.0), ("b", "b", 0.0), ("c", "c", 1.0)]


def test_every_exported_interview_is_read_once(spark, sf0001):
    keys = set()
    for row in spark.read.parquet(f"{sf0001}/farmer_exports.parquet").collect():
        keys |= {r["KEY"] for r in csv.DictReader(StringIO(row.content, newline=""))}
    got = Q.read_farmer_exports(spark, sf0001)
    assert sorted(r.submission_key for r in got.select("submission_key").collect()) == sorted(keys)


def test_history_holds_only_the_cohorts_of_its_run(spark, tmp_path):
    def publish(rows, day):
        df = spark.createDataFrame(rows, "project string, score double")
        return io.publish_snapshot(df, str(tmp_path), "s", ["project"], dt.date(2024, 1, day))

    publish([("a", 1.0), ("b", 2.0)], 1)
    latest, history = publish([("b", 3.0), (None, 4.0), ("", 5.0)], 2)
    assert {(r.project, r.score) for r in spark.read.parquet(latest).collect()} == {("a", 1.0), ("b", 3.0), (None, 4.0), (None, 5.0)}
    second = spark.read.parquet(history).where("run_date = '2024-01-02'")
    assert {(r.project, r.score) for r in second.collect()} == {("b", 3.0), (None, 4.0), (None, 5.0)}


def test_latest_publication_replaces_the_one_before(spark):
    def publish(rows):
        df = spark.createDataFrame(rows, "project string, score double")
        latest, _ = io.publish_snapshot(df, io.new_run_dir(spark, "t"), "s", ["project"], dt.date(2024, 1, 1))
        io.announce(df, name, latest)

    name = f"test-{uuid.uuid4().hex}"
    publish([("1 ", 1.0), ("2", 2.0)])
    before = io.latest_published(spark, name)
    publish([("2", 3.0)])
    assert [tuple(r) for r in io.latest_published(spark, name).select("project", "score").collect()] == [("2", 3.0)]
    assert before.count() == 2
    with pytest.raises(LookupError):
        io.latest_published(spark, "never published")
