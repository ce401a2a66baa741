"""Near copies among embeddings: all pairs above a cosine, found by blocks of cover trees.

Equal vectors of a group are first merged into one point. The points are then sorted so that neighbours tend to
be together, and cut into blocks. Each block's cover tree goes to a file in the session's shared folder. A block is
compared with those blocks of its group whose covering balls come near enough, which the balls alone tell, and
its own links are summed in the task that compares it. Between two blocks only links between different clusters
are reported for the grouping, so a group of thousands of near copies never becomes millions of rows.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscore.llm.components import components
from fieldscore.llm.cover_tree import ROUNDING, CoverTree, close_pairs, distance
from fieldscore.llm.storage import new_folder, open_store, row_key, saved
from fieldscore.llm.vectors import as_doubles, centres, matrix, nearest_centre, sampled

BLOCK_POINTS = 2048  # points in one tree: what a task holds twice
MOST_CENTRES = 1024  # centres by which points are sorted; they never change a result
TASK_PAIRS, MOST_TASKS = 16, 10_000  # pairs of blocks that a task compares, unless that takes too many tasks
SPREAD = 32  # tasks that share the comparisons of one group's or one block's summaries


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def clusters(size: int, found: list[tuple]) -> np.ndarray:
    """For each point of a block the smallest place that its links lead to."""
    low = np.arange(size)
    while True:
        before = low.copy()
        for rows, columns, linked in found:
            low[rows] = np.minimum(low[rows], np.where(linked, low[columns].astype(np.int32), size).min(1))
        low = low[low]
        if (low == before).all():
            return low


def _block(units: np.ndarray, nodes: np.ndarray, copies: np.ndarray, least: float) -> dict:
    """A block's tree with the links inside it already counted."""
    tree = CoverTree(units, float(distance(least)) / 4)
    copies = copies[tree.order]
    found, links = list(close_pairs(tree, tree, least)), np.zeros(len(units), np.int64)
    for rows, columns, linked in found:
        links[rows] += linked @ copies[columns]
    return {"tree": tree, "nodes": nodes[tree.order], "copies": copies, "links": links, "low": clusters(len(units), found)}


def _write_blocks(points: DataFrame, folder: str, size: int, least: float) -> DataFrame:
    """Cut sorted points into blocks and store their trees; one row per block tells where it lies and its ball."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        held: list[tuple] = []
        for batch in batches:
            groups = np.array(batch.column("group").to_pylist(), object)
            columns = [batch.column(c).to_numpy() for c in ("node", "copies")]
            vectors = unit(matrix(batch.column("vector"), size))
            edges = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
            for lo, hi in zip(edges, edges[1:]):
                while lo < hi:
                    if held and (held[0][0] != groups[lo] or sum(len(h[1]) for h in held) == BLOCK_POINTS):
                        yield held[0][0], *(np.concatenate([h[k] for h in held]) for k in (1, 2, 3))
                        held = []
                    until = min(hi, lo + BLOCK_POINTS - sum(len(h[1]) for h in held))
                    held.append((groups[lo], vectors[lo:until], *(c[lo:until] for c in columns)))
                    lo = until
        if held:
            yield held[0][0], *(np.concatenate([h[k] for h in held]) for k in (1, 2, 3))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path)
        name, at = uuid.uuid4().hex, 0
        with store.open_output_stream(f"{path}/{name}") as sink:
            for group, units, nodes, copies in runs(batches):
                block = _block(units, nodes, copies, least)
                data = pickle.dumps(block, protocol=5)
                sink.write(data)
                tree = block["tree"]
                row = [group, name, at, len(data), tree.units[0].tolist(), float(tree.reach[0])]
                yield pa.record_batch([[v] for v in row], ["group", "name", "at", "length", "centre", "reach"])
                at += len(data)

    schema = "group string, name string, at long, length long, centre array<double>, reach double"
    ordered = points.repartitionByRange("group", "cell", "node").sortWithinPartitions("group", "cell", "node")
    return saved(ordered.mapInArrow(write, schema), "vector-blocks")


def _links(blocks: DataFrame, folder: str, least: float) -> DataFrame:
    """Compare blocks whose balls come near: rows (a, null, links of point a), and (a, b, null) for linked clusters."""
    ours = blocks.select("group", *(F.col(c).alias(f"a_{c}") for c in blocks.columns if c != "group"))
    theirs = blocks.select("group", *(F.col(c).alias(f"b_{c}") for c in blocks.columns if c != "group"))
    ours = ours.withColumn("part", F.pmod(F.hash("a_name", "a_at"), F.lit(SPREAD)))
    theirs = theirs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dot = F.aggregate(F.zip_with("a_centre", "b_centre", lambda x, y: x * y), F.lit(0.0), lambda t, x: t + x)
    apart = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * dot))
    near = apart <= F.col("a_reach") + F.col("b_reach") + float(distance(least)) + ROUNDING
    places = [f"{side}_{c}" for side in "ab" for c in ("name", "at", "length")]
    pairs = saved(ours.join(theirs, ["group", "part"]).where(near).select(*places), "vector-block-pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        held, mine, links = None, None, None

        def load(name: str, at: int, length: int) -> dict:
            with store.open_input_file(f"{path}/{name}") as source:
                return pickle.loads(source.read_at(length, at))

        def counted() -> pa.RecordBatch:
            some = np.flatnonzero(links)
            nodes = pa.array(mine["nodes"][some])
            return pa.record_batch([nodes, pa.nulls(len(some), pa.int64()), pa.array(links[some])], ["a", "b", "links"])

        for pair in (r for batch in batches for r in batch.to_pylist()):
            place, other = [tuple(pair[f"{side}_{c}"] for c in ("name", "at", "length")) for side in "ab"]
            if place != held:
                if held:
                    yield counted()
                held, mine = place, load(*place)
                links = np.zeros(len(mine["nodes"]), np.int64)
            if other == place:
                links += mine["links"]
                ends = [(mine["nodes"], mine["nodes"][mine["low"]])]
            else:
                theirs, ends = load(*other), []
                for rows, columns, linked in close_pairs(mine["tree"], theirs["tree"], least):
                    links[rows] += linked @ theirs["copies"][columns]
                    if place < other:
                        i, j = np.nonzero(linked)
                        both = np.stack([mine["low"][rows[i]], theirs["low"][columns[j]]])
                        i, j = np.unique(both, axis=1)
                        ends.append((mine["nodes"][i], theirs["nodes"][j]))
            for a, b in ends:
                a, b = a[a != b], b[a != b]
                yield pa.record_batch([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], ["a", "b", "links"])
        if held:
            yield counted()

    tasks = min(MOST_TASKS, pairs.count() // TASK_PAIRS + 1)
    dealt = pairs.repartition(tasks, "a_name", "a_at", F.pmod(F.hash("b_name", "b_at"), F.lit(SPREAD)))
    return saved(dealt.sortWithinPartitions("a_name", "a_at").mapInArrow(compare, "a long, b long, links long"), "vector-links")


def near_vectors(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label"
) -> DataFrame:
    """Link vectors of the same group whose cosine, in double precision, is at least ``least``.

    One row per input row: ``id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest id that
    links lead to, its own included) and ``kept`` (whether that is its own). Rows with a null group, and vectors that
    are null, all zero, or hold null or non-finite components, link with nothing. Shorter vectors count as filled up
    with zeros. Repeated rows link with each other; null ids never name a component that has another id.
    """
    spark, key = vectors.sparkSession, ["_key", "_key2"]
    group, vector = F.col(group_col).cast("string"), as_doubles(vector_col)
    read = vectors.select(F.col(id_col).alias("id"), group.alias("group"), vector.alias("vector"))
    usable = F.col("group").isNotNull() & F.exists("vector", lambda x: x != 0)
    read = read.withColumn("vector", F.when(usable, F.col("vector")))
    rows = read.select("*", *row_key("group", "vector"))
    distinct = rows.where("vector is not null").groupBy(*key).agg(
        F.min("id").alias("least_id"), F.count("*").alias("copies"), F.first("group").alias("group"), F.first("vector").alias("vector")
    )
    points = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "vector-points")
    count, size = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = size or 1
    wanted = min(MOST_CENTRES, count // BLOCK_POINTS + 1)
    picked = sampled(points, "vector", size, 16 * wanted)
    middle = centres(unit(picked), wanted) if len(picked) else picked

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = nearest_centre(unit(matrix(batch.column("vector"), size)), middle)
            yield batch.append_column("cell", pa.array(cells, pa.int32()))

    sorted_by = points.select("node", "copies", "group", "vector").mapInArrow(
        sort, "node long, copies long, group string, vector array<double>, cell int"
    )
    folder = new_folder(spark, "vector-trees")
    found = _links(_write_blocks(sorted_by, folder, size, least), folder, least)
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = components(found.where("b is not null").select("a", "b"))
    joined = points.drop("vector", "group").join(links, "node").join(roots, "node", "left")
    joined = joined.withColumn("root", F.coalesce("root", "node"))
    smallest = joined.groupBy("root").agg(F.min("least_id").alias("component_id"))
    result = joined.join(smallest, "root").select(*key, (F.col("links") - 1).alias("n_links"), "component_id")
    return rows.drop("vector", "group").join(result, key, "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
    )
