"""Joining documents whose sets of word 5-grams are similar.

Candidates come from MinHash bands. Within a bucket of candidates, MinHash values are compared a few at a
time; a pair is dropped as soon as the posterior probability that its Jaccard similarity reaches the threshold
falls below a tolerance. The similarity of the remaining pairs is computed exactly from their n-grams.

Equal word sequences are joined once, as one text with a number of copies. Pairs are counted where they are
compared and never written out, and large buckets are compared block by block in separate tasks, so a group
of thousands of near copies neither multiplies rows nor meets in one task.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscore.llm.components import components
from fieldscore.llm.storage import only_chosen, row_key, saved, slices, texts_of
from fieldscore.llm.text_arrays import code_points, hash_runs, mix, runs, white_space

BANDS, ROWS = 32, 4  # a pair of similarity 0.8 shares no band with probability 5e-8
HASHES = BANDS * ROWS
STEP = 16  # MinHash values compared at a time
BLOCK_TEXTS, BLOCK_WORDS = 1024, 4_000_000  # expected size of a block of a bucket, at most


@functools.cache
def _multipliers() -> np.ndarray:
    return mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def word_grams(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and where each text's words begin, then the same for its word n-grams.

    Words are separated by white space and compared in lower case. A text of fewer than n words, but not
    none, has one n-gram made of them all.
    """
    codes, text_ends = code_points(texts)
    starts, ends = runs(~white_space()[codes])
    words = hash_runs(codes, starts, ends)
    text = np.searchsorted(text_ends, starts, "right")
    firsts = np.searchsorted(text, np.arange(len(texts) + 1))
    grams, last = np.zeros(len(words), np.uint64), firsts[text + 1]
    for k in range(n):
        at = np.arange(k, len(words) + k)
        word = np.where(at < last, words[np.minimum(at, len(words) - 1)], 0) if len(words) else words
        grams = mix(grams + word + np.uint64(k + 1))
    place = np.arange(len(words))
    whole = (place + n <= last) | (place == firsts[text])
    kept = np.concatenate([[0], np.cumsum(whole)])
    return words, firsts, grams[whole], kept[firsts]


def min_hashes(grams: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values of each text that has n-grams, one row per text."""
    begin = firsts[:-1][np.diff(firsts) > 0]
    out = np.empty((HASHES, len(begin)), np.uint32)
    if len(begin):
        for k, factor in enumerate(_multipliers()):
            out[k] = np.minimum.reduceat(grams * factor, begin) >> np.uint64(32)
    return np.ascontiguousarray(out.T)


def needed_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """After how many compared MinHash values how many must match, lest the pair is dropped.

    With a uniform prior, the similarity after m matches of n has a Beta(m + 1, n - m + 1) distribution.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        chance = [math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(n + 1)]
        reached = np.cumsum(chance)  # entry m: probability that the similarity is at least the threshold
        out.append((n, int(np.argmax(reached >= tolerance))))
    return out


def _signatures(id_col: str, text_col: str, n: int):
    """Per document: a digest of its word sequence, its number of words, and its band keys."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(40))
        for batch in slices(batches, text_col, 2_000_000):
            words, word_firsts, grams, firsts = word_grams(texts_of(batch, text_col), n)
            values = min_hashes(grams, firsts).astype(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(salt, values.shape[:2]).copy()
            for r in range(ROWS):
                keys = mix(keys + values[:, :, r])
            has = np.diff(firsts) > 0
            nodes = [
                hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest() if b > a else None
                for a, b in zip(word_firsts.tolist(), word_firsts[1:].tolist())
            ]
            offsets = np.concatenate([[0], np.cumsum(has) * BANDS]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64).ravel()))
            columns = [pa.array(nodes, pa.binary()), pa.array(np.diff(word_firsts)), bands]
            rest = [c for c in batch.schema.names if c != text_col]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *columns], [*rest, "node", "words", "bands"])

    return compute


def _sets(n: int):
    """Per text: its n-grams as sorted distinct hashes, and its MinHash values."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2_000_000):
            _, _, grams, firsts = word_grams(texts_of(batch, "text"), n)
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(firsts.tolist(), firsts[1:].tolist())]
            values = [v.tobytes() for v in min_hashes(grams, firsts)]
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(sets, pa.binary()), pa.array(values, pa.binary())],
                [*rest, "grams", "hashes"],
            )

    return compute


def _whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, recut so that the rows of a key come together; several keys may share a table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = np.stack([batch.column(k).to_numpy() for k in key], 1)
        last = int(np.argmax((keys == keys[-1]).all(1)))  # first row of the batch's last key
        before = [held[-1].column(k)[-1].as_py() for k in key] if held else None
        if last or (held and before != keys[-1].tolist()):
            yield pa.Table.from_batches([*held, *([batch.slice(0, last)] if last else [])])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _compare(left: np.ndarray, right: np.ndarray, rows: dict, threshold: float, needed: list[tuple[int, int]]):
    """Yield (text, similar texts) for each text of ``left`` against those of ``right`` that come after it."""
    sets = [np.frombuffer(g, np.uint64) for g in rows["grams"]]
    sizes = np.array([len(s) for s in sets])
    names, local = np.unique(np.concatenate(sets), return_inverse=True)
    local = np.split(local, np.cumsum(sizes)[:-1])
    hashes = np.stack([np.frombuffer(h, np.uint32) for h in rows["hashes"]])
    buckets, bucket = rows["buckets"], rows["bucket"]
    place = int(np.argmax(buckets[left[0]] == bucket))
    marked = np.zeros(len(names), bool)
    for a in left:
        others = right[right > a] if left is right else right
        common = (buckets[others] == buckets[a]) & (buckets[a] != 0)
        others = others[common.argmax(1) == place]  # a pair is compared in its first common bucket only
        matches, done = np.zeros(len(others), np.int64), 0
        for n, least in needed:
            matches += (hashes[others, done:n] == hashes[a, done:n]).sum(1)
            alive = matches >= least
            others, matches, done = others[alive], matches[alive], n
            if not len(others):
                break
        if len(others):
            marked[local[a]] = True
            starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
            shared = np.add.reduceat(marked[np.concatenate([local[o] for o in others])], starts, dtype=np.int64)
            marked[local[a]] = False
            yield a, others[shared >= threshold * (sizes[a] + sizes[others] - shared) - 1e-9]


def _links(threshold: float, tolerance: float):
    """Per text of a pair of blocks: how many texts and documents it links to, and a text it is connected with."""
    needed = needed_matches(threshold, tolerance)
    key = ["bucket", "first_block", "second_block"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, key):
            keys = np.stack([table.column(k).to_numpy() for k in key], 1)
            edges = [0, *(np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1).tolist(), len(keys)]
            for start, end in zip(edges, edges[1:]):
                part = table.slice(start, end - start)
                rows = {c: part.column(c).to_pylist() for c in ("node", "grams", "hashes")}
                rows |= {"bucket": keys[start, 0], "buckets": np.stack(part.column("buckets").to_numpy())}
                block, copies = part.column("block").to_numpy(), part.column("copies").to_numpy()
                first, second = (np.flatnonzero(block == b) for b in keys[start, 1:])
                if keys[start, 1] == keys[start, 2]:
                    second = first
                texts, documents = np.zeros(len(block), np.int64), np.zeros(len(block), np.int64)
                group = np.arange(len(block))
                if len(first) and len(second):
                    for a, similar in _compare(first, second, rows, threshold, needed):
                        texts[a] += len(similar)
                        documents[a] += copies[similar].sum()
                        texts[similar] += 1
                        documents[similar] += copies[a]
                        joined = np.unique(group[np.append(similar, a)])
                        if len(joined) > 1:
                            group[np.isin(group, joined)] = joined[0]
                found = np.flatnonzero(texts)
                if len(found):
                    nodes = pa.array(rows["node"], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [nodes.take(found), nodes.take(group[found]), pa.array(texts[found]), pa.array(documents[found])],
                        ["node", "root", "texts", "documents"],
                    )

    return compute


def ngram_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    n: int = 5,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of at least ``threshold``.

    One row per input row: ``id``; ``class_id``, the smallest id among all documents it is connected with;
    ``n_links``, the number of other documents it is linked to, copies included; ``n_texts``, the number of
    different texts among them; ``stays``, true for the class's document with the smallest id (and rows that
    repeat it); ``_key`` and ``_key2``. Null texts and texts without words link to nothing
    and are classes of their own. A null id names a class only where it has no other. An empty table gives an
    empty result. Other columns are ignored.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *row_key(id_col, text_col))
    signed = saved(
        read.mapInArrow(
            _signatures("id", "text", n),
            f"id {docs.schema[id_col].dataType.simpleString()}, _key long, _key2 int, node binary, words long, bands array<long>",
        ),
        "signatures",
    )
    texts = signed.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "_key", "_key2")).alias("one"),
        F.first("words").alias("words"),
        F.first("bands").alias("bands"),
    )
    texts = saved(texts, "texts")
    uses = texts.select("node", "words", F.explode("bands").alias("bucket"))
    # Bands that gather the same texts are one bucket: near copies share most of their bands.
    buckets = (
        uses.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.sum("words").alias("words"),
            F.expr("bit_xor(xxhash64(node))").alias("members"),
        )
        .where("size > 1")
        .groupBy("size", "words", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_TEXTS, F.col("words") / BLOCK_WORDS)).cast("int")
    buckets = saved(buckets.select("bucket", blocks.alias("blocks")), "buckets")
    members = uses.select("node", "bucket").join(buckets, "bucket").groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "blocks"))).alias("blocks")  # at most BANDS entries
    )
    candidates = texts.join(members, "node").select(
        "node",
        "copies",
        "one._key",
        "one._key2",
        F.transform("bands", lambda b: F.when(F.map_contains_key("blocks", b), b).otherwise(0)).alias("buckets"),
        "blocks",
    )
    sets = (
        read.select("text", "_key", "_key2")
        .join(candidates, ["_key", "_key2"])
        .withColumn("nth", F.expr("row_number() over (partition by _key, _key2 order by _key)"))
        .where("nth = 1")  # of repeated rows
        .select("node", "copies", "buckets", "blocks", "text")
        .mapInArrow(
            _sets(n),
            "node binary, copies long, buckets array<long>, blocks map<long, int>, grams binary, hashes binary",
        )
    )
    # A bucket of k blocks becomes k * (k + 1) / 2 tasks; a text goes to the k of them that need its block.
    block = F.pmod(F.xxhash64("node", "bucket"), F.col("count")).cast("int")
    tasks = (
        sets.select("*", F.explode("blocks").alias("bucket", "count"))
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .select(
            "node", "copies", "buckets", "grams", "hashes", "bucket", "block",
            F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("second_block"),
        )
    )
    key = ["bucket", "first_block", "second_block"]
    links = saved(
        tasks.repartition(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(_links(threshold, tolerance), "node binary, root binary, texts long, documents long"),
        "text-links",
    )
    roots = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    labelled = texts.select("node", "copies", "one").join(counts, "node", "left").join(roots, "node", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "node"))
    classes = labelled.groupBy("root").agg(F.min("one").alias("first"))
    described = labelled.join(classes, "root").select(
        "node",
        "first",
        (F.coalesce("documents", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_texts"),
    )
    alone = F.col("node").isNull()
    stays = (F.col("_key") == F.col("first._key")) & (F.col("_key2") == F.col("first._key2"))
    return signed.join(described, "node", "left").select(
        "id",
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_texts", F.lit(0)).alias("n_texts"),
        (alone | stays).alias("stays"),
        "_key",
        "_key2",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class of :func:`ngram_join`: the one with the class's smallest id."""
    joined = ngram_join(docs, id_col, text_col, **options)
    return only_chosen(docs, joined.where("stays"), id_col, text_col)
