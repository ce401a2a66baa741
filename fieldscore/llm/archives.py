"""Web archives in ZIP packages, written and read without unpacking.

A package holds two stored members: ``archive/data.warc.gz``, WARC records that are each compressed on their
own, and ``indexes/index.cdxj``, one line per record with its place in that member. The reader parses the
package's central directory, including its ZIP64 form, finds where the members lie, and then reads single
records by their byte range, from any file system that Spark's executors reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscore.llm.storage import new_folder, open_store, saved

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
END, END64, LOCATOR64, ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"
IN_ZIP64, IN_ZIP64_SHORT = 0xFFFFFFFF, 0xFFFF  # these values say that the ZIP64 fields hold the number
READ_TOGETHER = 4_000_000  # records within so many bytes of each other are fetched in one read
MOST_TASKS = 10_000  # that read packages
SPREAD = 16  # tasks that share the pages of one payload
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# ---------------------------------------------------------------- records
def warc_record(page: dict) -> bytes:
    """A response with its payload or, where ``refers_to`` is set, a revisit that names an earlier response."""
    revisit = page["refers_to"] is not None
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Target-URI: {json.dumps(page['url'] or '')[1:-1]}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{page['payload_digest']}",
        *([f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers of the record and of its HTTP message (names in lower case), and the payload it carries."""

    def headers(head: bytes) -> dict[str, str]:
        pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
        return {name.lower(): value.strip() for name, _, value in pairs}

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return {"warc": warc, "http": headers(http), "payload": payload}


# ---------------------------------------------------------------- packages
def write_package(sink: io.IOBase, pages: Iterator[dict]) -> int:
    """Write pages as one package to a stream that need not seek; the number of records."""
    index, at = [], 0
    with zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED, allowZip64=True) as package:
        with package.open(RECORDS, "w", force_zip64=True) as member:
            for page in pages:
                record = gzip.compress(warc_record(page), 3, mtime=0)
                member.write(record)
                index.append(json.dumps({"id": page["id"], "offset": at, "length": len(record)}))
                at += len(record)
        with package.open(INDEX, "w", force_zip64=True) as member:
            member.write("\n".join(index).encode())
    return len(index)


def _directory(source) -> tuple[int, int]:
    """Where the central directory begins and how long it is."""
    size = source.size()
    tail_at = max(0, size - 65_557 - 20)  # the end record with the longest comment, and the ZIP64 locator
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    entries = struct.unpack_from("<H", tail, end + 10)[0]
    if IN_ZIP64 in (length, start) or entries == IN_ZIP64_SHORT:
        locator = tail.rfind(LOCATOR64, 0, end)
        (end64,) = struct.unpack_from("<Q", tail, locator + 8)
        record = source.read_at(56, end64)
        if locator < 0 or record[:4] != END64:
            raise ValueError("damaged ZIP64 directory")
        length, start = struct.unpack_from("<QQ", record, 40)
    return start, length


def members(source) -> dict[str, tuple[int, int]]:
    """Offset and length of the content of each stored member of a package."""
    start, length = _directory(source)
    directory, at, out = source.read_at(length, start), 0, {}
    while directory[at : at + 4] == ENTRY:
        method = struct.unpack_from("<H", directory, at + 10)[0]
        _, size, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        stored, (header,) = struct.unpack_from("<I", directory, at + 20)[0], struct.unpack_from("<I", directory, at + 42)
        title = directory[at + 46 : at + 46 + name].decode()
        field, stop = at + 46 + name, at + 46 + name + extra
        while field < stop:
            tag, long = struct.unpack_from("<HH", directory, field)
            if tag == 1:  # the numbers that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{long // 8}Q", directory, field + 4))
                size, stored, header = (next(wide) if n == IN_ZIP64 else n for n in (size, stored, header))
            field += 4 + long
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<HH", source.read_at(4, header + 26))
            out[title] = (header + 30 + own_name + own_extra, size)
        at = stop + comment
    return out


# ---------------------------------------------------------------- Spark jobs
def write_archives(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0
) -> tuple[str, DataFrame]:
    """Archive every page; the folder of the packages and their list (``name``, ``records``).

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is written in full and
    the others revisit it. Of rows that share that id too, it is the one with the first URL. Null ids rank lowest, and
    nothing revisits a page without an id. A null payload is empty. Each attempt of a task writes a package of its own,
    and the list names those of the attempts that counted.
    """
    folder = new_folder(pages.sparkSession, "archives")
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    read = read.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("sha1", F.sha1("payload"))
    repeated = (
        read.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("sha1")
        .agg(F.max("id").alias("kept_id"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("sha1", "kept_id", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path)
        name = f"{uuid.uuid4().hex}.wacz"
        rows = (r for batch in batches for k in range(0, batch.num_rows, 500) for r in batch.slice(k, 500).to_pylist())
        digested = (r | {"payload_digest": base64.b32encode(bytes.fromhex(r["sha1"])).decode()} for r in rows)
        with store.open_output_stream(f"{path}/{name}") as sink:
            count = write_package(sink, digested)
        yield pa.RecordBatch.from_pylist([{"name": name, "records": count}])

    # Rows with the same id share a part, so that one of them can be chosen there.
    dealt = read.withColumn("part", F.pmod(F.hash("id"), F.lit(SPREAD))).join(repeated, ["sha1", "part"], "left")
    nth = F.expr("row_number() over (partition by sha1, part, id order by url)")
    kept = F.col("id").eqNullSafe(F.col("kept_id")) & (nth == 1)
    marked = dealt.withColumn("refers_to", F.when(~kept, F.col("kept_id"))).drop("kept_id", "part")
    return folder, saved(marked.mapInArrow(write, "name string, records long").where("records > 0"), "archive-list")


def locate_records(folder: str, packages: DataFrame) -> DataFrame:
    """Where each record of the packages lies: ``name``, ``id`` (as text), ``offset`` and ``length`` in the package."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for name in (n for batch in batches for n in batch.column("name").to_pylist()):
            with store.open_input_file(f"{path}/{name}") as source:
                places = members(source)
                (data, _), (at, size) = places[RECORDS], places[INDEX]
                lines = [json.loads(line) for line in source.read_at(size, at).splitlines()]
            for k in range(0, len(lines), 10_000):
                part = lines[k : k + 10_000]
                yield pa.record_batch(
                    [
                        [name] * len(part),
                        pa.array([None if x["id"] is None else str(x["id"]) for x in part], pa.string()),
                        [data + x["offset"] for x in part],
                        [x["length"] for x in part],
                    ],
                    ["name", "id", "offset", "length"],
                )

    files = packages.select("name").repartition(max(1, min(MOST_TASKS, packages.count())), "name")  # a number, or tiny rows share a task
    return files.mapInArrow(locate, "name string, id string, offset long, length long")


def read_records(folder: str, places: DataFrame) -> DataFrame:
    """Read the records at ``places`` by their byte ranges: ``id``, ``url``, ``record_type``, ``payload``,
    ``payload_bytes`` and ``payload_digest`` (of the payload as read; a revisit has none and tells those of the full
    one) and ``refers_to``."""
    names = ["id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    types = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]

    def described(page: str | None, data: bytes) -> tuple:
        record = parse_record(gzip.decompress(data))
        warc, payload, refers = record["warc"], record["payload"], record["warc"].get("warc-refers-to")
        if warc["warc-type"] == "revisit":
            size, digest = int(record["http"]["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
        else:
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page, warc["warc-target-uri"], warc["warc-type"], payload, size, digest,
            refers and refers.removeprefix("<urn:page:")[:-1],
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            rows, at = batch.to_pylist(), 0
            while at < len(rows):
                first, until = rows[at], at
                while until < len(rows) and rows[until]["name"] == first["name"] and (
                    until == at or 0 <= rows[until]["offset"] + rows[until]["length"] - first["offset"] <= READ_TOGETHER
                ):
                    until += 1
                last = rows[until - 1]
                with store.open_input_file(f"{path}/{first['name']}") as source:
                    data = source.read_at(last["offset"] + last["length"] - first["offset"], first["offset"])
                cuts = ((r["id"], r["offset"] - first["offset"], r["length"]) for r in rows[at:until])
                found = [described(page, data[start : start + length]) for page, start, length in cuts]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                at = until

    return places.mapInArrow(
        read,
        "id string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string",
    )
