"""Pieces of CSV files hold every record once, wherever Spark cuts the files."""

import csv
import io
import os
import random
import tempfile

import pytest
from pyspark.sql.types import StructType

from fieldscore.sources.csv_pieces import csv_pieces
from fieldscore.sources.io import read_submissions


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_exports(line_end):
    """Made-up exports: notes with line breaks, quotes and commas, some longer than several blocks; a header with a line
    break; a file with only a header and an empty one."""
    folder, rng, files = tempfile.mkdtemp(prefix="pieces-"), random.Random(5), []
    parts = ["\n", '"', ",", "a", "é", "\r\n", " ", '""', "word"]
    for n, header in ((120, ["submission_key", "open_notes"]), (40, ["open_notes", "submission_key", "two\nlines"]), (0, ["submission_key"])):
        rows = []
        for i in range(n):
            note = "".join(rng.choices(parts, k=rng.choice([0, 3, 20, 900 if i % 30 == 7 else 5])))
            values = {"submission_key": f"{n}-{i}", "open_notes": f"<{note}>"}
            rows.append([values.get(h, "x") for h in header])
        with open(os.path.join(folder, f"{n}.csv"), "w", newline="") as f:
            csv.writer(f, lineterminator=line_end).writerows([header, *rows])
        files.append((header, rows))
    open(os.path.join(folder, "empty.csv"), "w").close()
    return folder, files


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_survive_cuts_inside_them(spark, small_blocks, line_end):
    folder, files = write_exports(line_end)
    assert spark.read.text(folder).rdd.getNumPartitions() > 20
    got = []
    for piece in csv_pieces(spark, folder, records=2).collect():
        header, *rows = csv.reader(io.StringIO(piece.content, newline=""))
        got += [(header, r) for r in rows if r]
    assert sorted(got) == sorted((header, r) for header, rows in files for r in rows)
    schema = StructType.fromDDL("submission_key string, open_notes string")
    read = {(r.submission_key, r.open_notes) for r in read_submissions(spark, folder, schema).collect()}
    assert read == {(r[h.index("submission_key")], r[h.index("open_notes")]) for h, rows in files for r in rows}
