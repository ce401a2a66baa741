"""The trie of shared conversation beginnings, with totals over each node's subtree.

A node is a distinct sequence of turns, named by its depth and a 128-bit hash that grows turn by turn. Totals go from
the leaves to the root by time-forward processing: nodes are sorted by falling depth, and each sends its total to its
parent through a priority queue that hands it out when the parent's turn comes. Nodes with few members fall into many
small subtrees, the shards, which are processed side by side; the nodes above them, of which there is a bounded number
on each level, come last and take up the totals of the shards' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldscore.llm.storage import new_folder, open_store, saved

NODE = ["depth", "key", "key2"]
MOST_QUEUED = 500_000  # messages that a queue holds in memory
MESSAGE = 5  # numbers in a message: its receiver (three), leaves and saved tokens


class SpillingQueue:
    """Messages in the order of their receivers; beyond ``most`` they are sorted and kept in files of ``folder``."""

    def __init__(self, folder: str, most: int = MOST_QUEUED):
        self.folder, self.most, self.held, self.runs = folder, most, [], []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.held, message)
        if len(self.held) > self.most:
            run = self._stored(np.array(sorted(self.held), np.int64))
            heapq.heappush(self.runs, (next(run), len(self.runs), run))
            self.held = []

    def _stored(self, messages: np.ndarray) -> Iterator[tuple]:
        """Write messages to a file; read them back a part at a time and remove it in the end."""
        store, path = open_store(self.folder)
        store.create_dir(path)
        name = f"{path}/{uuid.uuid4().hex}"
        with store.open_output_stream(name) as sink:
            sink.write(messages.tobytes())
        size, part = messages.nbytes, 8 * MESSAGE * 10_000
        del messages
        with store.open_input_file(name) as source:
            for at in range(0, size, part):
                data = source.read_at(min(part, size - at), at)
                yield from map(tuple, np.frombuffer(data, np.int64).reshape(-1, MESSAGE).tolist())
        store.delete_file(name)

    def take(self, receiver: tuple) -> Iterator[tuple]:
        """The messages for ``receiver``, which are the next ones or none."""
        while self.held and self.held[0][:3] == receiver:
            yield heapq.heappop(self.held)
        while self.runs and self.runs[0][0][:3] == receiver:
            message, number, run = self.runs[0]
            yield message
            if (following := next(run, None)) is None:
                heapq.heappop(self.runs)
            else:
                heapq.heapreplace(self.runs, (following, number, run))


def _forward(nodes: DataFrame, folder: str) -> DataFrame:
    """Add up subtrees within each partition. ``nodes`` brings what earlier passes sent (``n_children``, ``n_leaves``,
    ``saved_tokens``) and ``top``: whether a node has no parent here."""

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(folder)
        for batch in batches:
            columns = {c: batch.column(c).to_pylist() for c in batch.schema.names}
            own = zip(*(columns[c] for c in (*NODE, "up", "up2", "top", "n_convs", "size")))
            for row, (depth, key, key2, up, up2, top, n_convs, size) in enumerate(own):
                children, leaves = columns["n_children"][row], columns["n_leaves"][row]
                total = columns["saved_tokens"][row] + (n_convs - 1) * size
                for *_, below, tokens in queue.take((-depth, key, key2)):
                    children, leaves, total = children + 1, leaves + below, total + tokens
                leaves = leaves or 1
                columns["n_children"][row], columns["n_leaves"][row], columns["saved_tokens"][row] = children, leaves, total
                if not top:
                    queue.push((1 - depth, up, up2, leaves, total))
            yield pa.RecordBatch.from_pydict(columns, batch.schema)

    return nodes.sortWithinPartitions(F.desc("depth"), "key", "key2").mapInArrow(process, nodes.schema)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, fed id by id in ascending order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, done = None, None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in NODE], axis=1)
            ids = batch.column("conv_id").to_pylist()
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(ids)]
            for lo, hi in zip(edges, edges[1:]):
                text = ",".join(map(str, ids[lo:hi])).encode()
                if (mine := tuple(keys[lo].tolist())) == node:
                    running.update(b"," + text)
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = mine, hashlib.sha256(text)
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
                done = []
        if node:
            yield pa.record_batch([[v] for v in (*node, running.hexdigest())], [*NODE, "ends_sha256"])

    dealt = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return dealt.mapInArrow(digest, "depth long, key long, key2 long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shards: int = 1000,
) -> DataFrame:
    """One row per distinct beginning (the first 0, 1, 2 ... turns) of conversations.

    Turns are ordered by number, null first; turns that share a number, by a hash of their content, so a repeated row
    is a turn of its own. Null role or text is empty. ``conversations`` may list ids of conversations without turns
    too. Ids are integers, and rows with a null id belong to no conversation. Without any conversation there is no row.

    Columns: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (over the subtree: members but one, times code points of the last text), and
    ``ends_sha256`` (of the comma-joined ids of the members that end here). A subtree of at most one ``shards``-th of all
    conversations is processed in one task.
    """
    folder = new_folder(turns.sparkSession, "trie-queues")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    read = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.length(text).cast("long").alias("size"),
        *(F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "own"), (2, "own2"))),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "own", "own2")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = read.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.withColumns({"step": F.xxhash64("depth", "own"), "step2": F.xxhash64("depth", "own2")})
    hashed = placed.select(
        "conv_id", "depth", "size", "step", "step2",
        F.bit_xor("step").over(so_far).alias("key"),
        F.bit_xor("step2").over(so_far).alias("key2"),
        F.lead("depth").over(order).isNull().alias("ends"),
    )
    paths = saved(
        hashed.select("conv_id", *NODE, "size", "ends", F.expr("key ^ step").alias("up"), F.expr("key2 ^ step2").alias("up2")), "trie-paths"
    )
    root = {"depth": F.lit(0).cast("long"), **{c: F.lit(0).cast("long") for c in ("key", "key2", "size", "up", "up2")}}
    members = paths.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        listed = conversations.select(F.col(id_col).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        members = members.union(listed.join(members, "conv_id", "left_anti").select("conv_id", F.lit(True)))
    paths = paths.unionByName(members.withColumns(root))

    grouped = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("size", "up", "up2"))
    )
    nodes = saved(grouped, "trie-nodes")
    most = max(1, (nodes.agg(F.max("n_convs")).first()[0] or 0) // shards)
    upper, lower = nodes.where(F.col("n_convs") > most), nodes.where(F.col("n_convs") <= most)
    # On the way down a conversation's path, its shard begins at the first node with few members.
    begins = paths.join(upper, NODE, "left_anti").groupBy("conv_id").agg(F.min(F.struct(*NODE)).alias("shard"))
    none_sent = {c: F.lit(0).cast("long") for c in ("n_children", "n_leaves", "saved_tokens")}
    sharded = lower.join(begins, "conv_id").withColumns({"top": F.struct(*NODE) == F.col("shard"), **none_sent})
    inside = saved(_forward(sharded.repartition("shard").drop("shard"), folder), "trie-shards")
    sent = inside.where("top").groupBy((F.col("depth") - 1).alias("depth"), F.col("up").alias("key"), F.col("up2").alias("key2")).agg(
        F.count("*").alias("n_children"), *(F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens"))
    )
    above = upper.join(sent, NODE, "left").fillna(0, list(none_sent)).withColumn("top", F.col("depth") == 0)
    above = _forward(above.select(inside.columns).repartition(1), folder)

    def with_parent(children: DataFrame, parents: DataFrame) -> DataFrame:
        """Parents with many children are all in ``upper``, which is small enough for Spark to broadcast."""
        named = parents.select(
            (F.col("depth") + 1).alias("depth"), F.col("key").alias("up"), F.col("key2").alias("up2"), F.col("conv_id").alias("parent_conv_id")
        )
        return children.join(named, ["depth", "up", "up2"], "left")

    below_upper = inside.where("top").unionByName(above)
    whole = with_parent(inside.where("not top"), lower).unionByName(with_parent(below_upper, upper))
    digests = _digests(paths.where("ends").select("conv_id", *NODE))
    nobody = F.lit(hashlib.sha256().hexdigest())
    return whole.join(digests, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )
