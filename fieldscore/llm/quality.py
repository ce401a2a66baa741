"""A quality classifier trained without labels.

Simple heuristics vote on each document, and abstain where they have no opinion. Expectation-maximisation over
the counts of all voting patterns estimates how accurate each heuristic is, which gives every pattern a
probability of good quality. These probabilities train a linear scorer over hashed features of the text, which
then judges every document, including those on which the heuristics are silent.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscore.llm.storage import by_slices, slices, texts_of
from fieldscore.llm.text_arrays import code_points, hash_runs, letters, mix, runs, white_space

BUCKETS = 1 << 16  # hashed features
SAMPLE = 6_000  # documents, about, on which the scorer is fitted


HEURISTICS = ("symbols", "capitals", "letters", "repeats", "sentences", "length", "prose")


def votes(texts: list[str]) -> np.ndarray:
    """What each heuristic says of each text: 1 good, -1 bad, 0 nothing."""
    codes, ends = code_points(texts)
    raw = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.concatenate([[0], ends[:-1]])
    size = np.maximum(ends - begins - 1, 1)

    def share(of: np.ndarray) -> np.ndarray:
        return np.add.reduceat(of, begins, dtype=np.int64) / size if len(texts) else size

    letter, space = letters()[codes], white_space()[codes]
    symbols = share(~letter & ~space & ~np.isin(codes, np.frombuffer(b"0123456789.,;:'\"()?-", np.uint8)))
    capitals = share(raw != codes)
    stops = share(np.isin(codes, np.frombuffer(b".?!", np.uint8)) & np.roll(letter, 1) & np.roll(space, -1))
    starts, word_ends = runs(~space)
    text = np.searchsorted(ends, starts, "right")
    total = np.bincount(text, minlength=len(texts))
    distinct = np.unique(hash_runs(codes, starts, word_ends) ^ mix(text.astype(np.uint64)), return_index=True)[1]
    fresh = np.bincount(text[distinct], minlength=len(texts)) / np.maximum(total, 1)
    varied = (total < 20) | (fresh > 0.3)
    faults = {
        "symbols": symbols > 0.03,
        "capitals": capitals > 0.3,
        "letters": share(letter) < 0.7,
        "repeats": (total >= 20) & (fresh < 0.15),
        "sentences": stops < 1 / 600,
        "length": size < 30,
    }
    # A text free of one fault may have another, so silence is no praise; only what reads as prose gets that.
    prose = varied & (symbols < 0.02) & (capitals < 0.2) & (stops > 1 / 400)
    return np.stack([*(-faults[h].astype(np.int32) for h in HEURISTICS[:-1]), prose.astype(np.int32)], 1)


GUESS_VOTES = 10_000  # weight of the first guess at a heuristic's accuracy


@dataclasses.dataclass(frozen=True)
class LabelModel:
    """``accuracy[heuristic, 0]`` is how often its votes for bad are right, ``[.., 1]`` its votes for good."""

    accuracy: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of votes. Silence says nothing; without votes it is a half."""
        odds = np.log(self.accuracy / (1 - self.accuracy))
        return 1 / (1 + np.exp((patterns < 0) @ odds[:, 0] - (patterns > 0) @ odds[:, 1]))


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> LabelModel:
    """Expectation-maximisation over voting patterns.

    Texts are bad in different ways, so a fault is often found by one heuristic alone, about which few votes say
    little. The first guess at the accuracies therefore counts as ``GUESS_VOTES`` votes more.
    """
    cast = np.stack([patterns < 0, patterns > 0], 2) * counts[:, None, None]
    guess = np.tile([0.95, 0.9], (patterns.shape[1], 1))
    model = LabelModel(guess)
    for _ in range(rounds):
        good = model.posterior(patterns)
        right = np.einsum("phs,ps->hs", cast, np.stack([1 - good, good], 1))
        last, model = model, LabelModel((right + guess * GUESS_VOTES) / (cast.sum(0) + GUESS_VOTES))
        if np.abs(model.accuracy - last.accuracy).max() < 1e-6:
            break
    return model


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of texts, as buckets, texts and weights; a text's weights add up to about 1.

    A feature is a pair of neighbouring characters by kind (capital, other letter, digit, white space, or the
    symbol itself), or a word boundary and how the word before it compares with the one before that.
    """
    codes, ends = code_points(texts)
    raw = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = np.where(letters()[codes], np.where(raw == codes, 1, 2), np.where(white_space()[codes], 3, codes + np.uint32(8)))
    kind = np.where((codes >= 48) & (codes <= 57), 4, kind).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    pairs = mix((kind << np.uint64(32)) | np.roll(kind, 1)) % np.uint64(BUCKETS // 2)
    starts = np.flatnonzero((kind == 3) & (np.roll(kind, -1) != 3))
    length = np.minimum(np.diff(starts, prepend=0), 30).astype(np.uint64)
    first, second = codes[np.minimum(starts + 1, len(codes) - 1)], codes[np.minimum(starts + 2, len(codes) - 1)]
    same = (length == np.roll(length, 1)) & (first == np.roll(first, 1)) & (second == np.roll(second, 1))
    repeated = mix(length * np.uint64(2) + same) % np.uint64(BUCKETS // 2) + np.uint64(BUCKETS // 2)
    key = np.concatenate([text, text[starts]]) * BUCKETS + np.concatenate([pairs, repeated]).astype(np.int64)
    found, n = np.unique(key, return_counts=True)
    text, bucket = np.divmod(found, BUCKETS)
    return bucket, text, n / np.bincount(text, n, len(texts))[text]


def score_texts(weights: np.ndarray, texts: list[str]) -> np.ndarray:
    """Probability of good quality of each text; the last weight is the constant."""
    bucket, text, value = features(texts)
    raw = np.bincount(text, np.sqrt(value) * weights[bucket], len(texts)) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def fit_scorer(
    bucket: np.ndarray, text: np.ndarray, value: np.ndarray, target: np.ndarray, epochs: int = 120, rate: float = 0.5
) -> np.ndarray:
    """Logistic regression of probabilities ``target`` on :func:`features`, by gradient descent with a step
    size per feature."""
    weights, square, count = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8), max(1, len(target))
    value = np.sqrt(value)
    for _ in range(epochs):
        raw = np.bincount(text, value * weights[bucket], len(target)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(raw, -500, 500))) - target) / count
        slope = np.append(np.bincount(bucket, value * error[text], BUCKETS), error.sum()) + 1e-6 * weights
        square += slope**2
        weights -= rate * slope / np.sqrt(square)
    return weights


def _vote(column: pa.Array) -> pa.Array:
    return by_slices(column, lambda texts: pa.array(votes(texts).tolist(), pa.list_(pa.int32())))


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of each text in compact form, so that no texts travel to the driver."""
    for batch in slices(batches, "text"):
        bucket, text, value = features(texts_of(batch, "text"))
        edges = np.searchsorted(text, np.arange(1, batch.num_rows))
        packed = [[a.tobytes() for a in np.split(x, edges)] for x in (bucket.astype("<i4"), value.astype("<f4"))]
        yield pa.record_batch([_vote(batch.column("text")), *packed], ["votes", "buckets", "values"])


def score_column(spark: SparkSession, weights: np.ndarray, text: Column | str) -> Column:
    """:func:`score_texts` as a column; null text counts as empty."""
    shared = spark.sparkContext.broadcast(weights)  # BUCKETS numbers

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return by_slices(column, lambda texts: pa.array(score_texts(shared.value, texts), pa.float64()))

    return score(text)


def classify_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE
) -> DataFrame:
    """Score every document's quality: ``id``, ``score`` (0 to 1) and ``good`` (score of at least 0.5).

    The heuristics' votes are counted over all documents. The scorer is fitted on about ``sample`` documents,
    drawn at random; long and short ones weigh the same. Null text counts as
    empty. An empty table gives an empty result. Other columns are ignored.
    """
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    seen = read.select(F.arrow_udf(_vote, "array<int>")("text").alias("votes")).groupBy("votes").count()
    seen = seen.collect()  # at most 3 to the power of the heuristics
    if not seen:
        return read.select("id", F.lit(None).cast("double").alias("score"), F.lit(None).cast("boolean").alias("good"))
    counts = np.array([r["count"] for r in seen])
    model = fit_labellers(np.array([r["votes"] for r in seen]), counts)
    chosen = read.where(F.rand(17) < min(1.0, sample / counts.sum())).select("text")
    rows = chosen.mapInArrow(_sampled_features, "votes array<int>, buckets binary, values binary").toArrow()
    patterns = np.array(rows.column("votes").to_pylist(), np.int64).reshape(-1, len(HEURISTICS))
    bucket = [np.frombuffer(b, "<i4") for b in rows.column("buckets").to_pylist()]
    value = [np.frombuffer(v, "<f4") for v in rows.column("values").to_pylist()]
    text = np.repeat(np.arange(len(bucket)), [len(b) for b in bucket])
    none = np.zeros(0, np.int64)
    weights = fit_scorer(np.concatenate([none, *bucket]), text, np.concatenate([none, *value]), model.posterior(patterns))
    scored = read.select("id", score_column(docs.sparkSession, weights, F.col("text")).alias("score"))
    return scored.withColumn("good", F.col("score") >= 0.5)
