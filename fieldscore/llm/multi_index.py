"""Search for the largest inner products through an inverted multi-index.

Vectors are halved and each half gets the nearest of a few codes, so that a pair of codes names a cell. The cells
are stored in the session's shared folder. A search walks the cells from the most promising one on: the score of
a row is at most the sum of what its two halves can reach, which is the half scores of the codes plus the codes'
radii. It stops once no cell left can change a result, so results are those of a full scan.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections import OrderedDict, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscore.llm.storage import new_folder, open_store, saved
from fieldscore.llm.vectors import as_doubles, centres, matrix, nearest_centre, sampled

CELL_ROWS = 2048  # rows that a cell has on average
PIECE_ROWS = 8192  # rows read together from a large cell
MOST_CODES = 256  # codes of each half; with the cells, their number stays bounded
KEPT_BYTES = 64_000_000  # pieces of cells that a searching task keeps
TASK_ANCHORS, MOST_TASKS = 32, 10_000  # anchors that a task searches for, unless that takes too many tasks
EXACT = 2.0**53  # doubles hold all integers below this


class MultiIndex:
    """The stored cells: codes of both halves, and where the pieces of each cell lie."""

    def __init__(self, folder: str, codes: tuple[np.ndarray, np.ndarray], pieces: list[dict]):
        self.folder, self.codes = folder, codes
        self.radius = [np.zeros(len(c)) for c in codes]
        self.cells: dict[tuple[int, int], list[tuple]] = defaultdict(list)
        for p in pieces:
            self.cells[p["first"], p["second"]].append((p["name"], p["at"], p["rows"]))
            for half, code in enumerate(("first", "second")):
                self.radius[half][p[code]] = max(self.radius[half][p[code]], p[f"{code}_radius"])
        self.kept: OrderedDict | None = None

    def piece(self, name: str, at: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and vectors of a stored piece."""
        if self.kept is None:
            self.kept, (self.store, self.path) = OrderedDict(), open_store(self.folder)
        if (name, at) in self.kept:
            self.kept.move_to_end((name, at))
            return self.kept[name, at]
        size = sum(c.shape[1] for c in self.codes)
        with self.store.open_input_file(f"{self.path}/{name}") as source:
            data = np.frombuffer(source.read_at(rows * (size + 2) * 8, at), np.int64)
        found = data[:rows], data[rows : 2 * rows], data[2 * rows :].reshape(rows, size).astype(np.float64)
        self.kept[name, at] = found
        while len(self.kept) > 1 and sum(v[2].nbytes for v in self.kept.values()) > KEPT_BYTES:
            self.kept.popitem(last=False)
        return found

    def walk(self, anchor: np.ndarray) -> Iterator[tuple[float, list[tuple]]]:
        """The cells in falling order of the score that their rows can reach, with that bound."""
        cut = self.codes[0].shape[1]
        orders, bounds = [], []
        for codes, radius, half in zip(self.codes, self.radius, (anchor[:cut], anchor[cut:])):
            bound = codes @ half + radius * math.sqrt(half @ half)
            orders.append(np.argsort(-bound))
            bounds.append(bound[orders[-1]])
        heap, seen = [(-(bounds[0][0] + bounds[1][0]), 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            if pieces := self.cells.get((int(orders[0][i]), int(orders[1][j]))):
                yield abs(bound) * 1e-9 - bound + 1e-3, pieces  # above any error of rounding
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(bounds[0]) and b < len(bounds[1]) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-(bounds[0][a] + bounds[1][b]), a, b))


class Window:
    """The first ``most`` rows, by falling score and then by id, among those with scores from ``low`` to ``high``."""

    def __init__(self, most: int, low: float = -math.inf, high: float = math.inf):
        self.most, self.low, self.high = most, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    @property
    def need(self) -> float:
        """A row with a lower score cannot enter any more."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.most else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores <= self.high) & (scores >= self.need)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            best = np.lexsort((ids, -scores))[: self.most]
            self.scores, self.ids = scores[best], ids[best]


def search(index: MultiIndex, anchor: np.ndarray, windows: list[Window], rows) -> None:
    """Fill all windows with the rows that ``rows(ids, labels)`` selects."""
    for bound, pieces in index.walk(anchor):
        need = min(w.need for w in windows)
        if bound < need:
            break
        for piece in pieces:
            ids, labels, vectors = index.piece(*piece)
            scores = vectors @ anchor
            some = np.flatnonzero((scores >= need) & rows(ids, labels))
            for w in windows:
                w.add(scores[some], ids[some])


def build_index(rows: DataFrame, size: int) -> MultiIndex:
    """Store rows (``id``, ``label``, ``vector``) by cells. Only codes and places of pieces pass through the driver;
    both are bounded by the number of cells and of tasks."""
    wanted = max(1, min(MOST_CODES, round(math.sqrt(rows.count() / CELL_ROWS))))
    sample, cut = sampled(rows, "vector", size, 32 * wanted), size - size // 2
    halves = (sample[:, :cut], sample[:, cut:])
    codes = tuple(centres(h, wanted) if len(h) else np.zeros((1, h.shape[1])) for h in halves)
    folder = new_folder(rows.sparkSession, "multi-index")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), size)
            for name, half, own in (("first", vectors[:, :cut], codes[0]), ("second", vectors[:, cut:], codes[1])):
                batch = batch.append_column(name, pa.array(nearest_centre(half, own), pa.int32()))
            yield batch

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path)
        name, at = uuid.uuid4().hex, 0
        with store.open_output_stream(f"{path}/{name}") as sink:
            for batch in batches:
                ids, labels, first, second = (batch.column(c).to_numpy() for c in ("id", "label", "first", "second"))
                vectors = matrix(batch.column("vector"), size)
                edges = np.flatnonzero((np.diff(first) != 0) | (np.diff(second) != 0)) + 1
                for part in np.split(np.arange(len(ids)), edges):
                    for own in (part[k : k + PIECE_ROWS] for k in range(0, len(part), PIECE_ROWS)):
                        x, i, j = vectors[own], int(first[own[0]]), int(second[own[0]])
                        far = [float(np.sqrt(((h - c) ** 2).sum(1).max())) for h, c in ((x[:, :cut], codes[0][i]), (x[:, cut:], codes[1][j]))]
                        data = np.concatenate([ids[own], labels[own], x.astype(np.int64).ravel()]).tobytes()
                        sink.write(data)
                        yield pa.record_batch(
                            [[v] for v in (i, j, name, at, len(own), *far)],
                            ["first", "second", "name", "at", "rows", "first_radius", "second_radius"],
                        )
                        at += len(data)

    typed = "id long, label long, vector array<long>, first int, second int"
    cells = rows.select("id", "label", "vector").mapInArrow(coded, typed).repartitionByRange("first", "second", "id").sortWithinPartitions("first", "second", "id")
    places = "first long, second long, name string, at long, rows long, first_radius double, second_radius double"
    return MultiIndex(folder, codes, saved(cells.mapInArrow(write, places), "multi-index-cells").toArrow().to_pylist())


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    most_positives: int = 5,
    most_negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """For rows matching the SQL condition ``anchors``: their closest rows of the same label, and for each of these the
    closest rows of other labels that score from ``least_percent`` percent of it up to it.

    A component x becomes the integer floor(scale * x); the score is the inner product, and ties go by the smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``; a
    positive without such a negative has no row. Ids are integers. Rows with a null id, label or vector take no part,
    nor do vectors with null, non-finite or extremely large components (scores must stay below 2^53). Shorter vectors
    count as filled up with zeros. An anchor that is repeated is searched once for each of its rows.
    """
    whole = F.transform(as_doubles(vector_col), lambda x: F.floor(x * scale).try_cast("long"))
    known = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    read = known.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), whole.alias("vector"), F.expr(anchors).alias("anchor")
    )
    longest = F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") * x.cast("double"))
    read = saved(read.where(F.forall("vector", F.isnotnull) & (longest < EXACT)), "whole-vectors")
    size = read.agg(F.max(F.size("vector"))).first()[0] or 2
    # Of equal vectors with one label, only the smallest ids can be among the first: as many as are asked for, and
    # the anchor itself.
    most = max(most_positives + 1, most_negatives)
    firsts = read.withColumn("nth", F.expr("row_number() over (partition by label, vector order by id)")).where(F.col("nth") <= most)
    index = build_index(firsts.select("id", "label", "vector"), size)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            out = []
            for own, label, anchor in zip(
                batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector"), size)
            ):
                closest = Window(most_positives)
                search(index, anchor, [closest], lambda ids, labels: (labels == label) & (ids != own))
                windows = [Window(most_negatives, math.ceil(least_percent * int(s) / 100), s) for s in closest.scores]
                windows = [(p, s, w) for p, s, w in zip(closest.ids, closest.scores, windows) if w.low <= w.high]
                if windows:
                    search(index, anchor, [w for *_, w in windows], lambda ids, labels: labels != label)
                for positive, score, w in windows:
                    out += [(own, positive, k + 1, n, int(score), int(s)) for k, (n, s) in enumerate(zip(w.ids, w.scores))]
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    chosen = read.where("anchor").select("id", "label", "vector")
    chosen = chosen.repartition(min(MOST_TASKS, chosen.count() // TASK_ANCHORS + 1), "id")
    return chosen.mapInArrow(
        mine, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
