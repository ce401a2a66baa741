"""Language identification of whole texts, including texts that mix languages.

The script of a word narrows down which languages it can be in. Letter trigrams score the word under each of
them, and a Viterbi pass over all words, with a penalty for switching language, labels spans of the text. A
text's language is the one whose spans hold most of its letters.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscore.llm.storage import by_slices, slices, texts_of
from fieldscore.llm.text_arrays import code_points, letters, mix, runs

UNDETERMINED = "und"

#: First code point of each script's main blocks, in ascending order.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
)
_STARTS = np.array([s for s, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_OF_BLOCK = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

BUCKETS = 1 << 18  # trigrams are hashed into so many
SWITCH_PENALTY = 8.0  # log-probability that a change of language costs
IMPOSSIBLE = -1e4  # score of a word in a language that is not written in its script


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """``scores[bucket, language]`` are log-probabilities of trigrams; ``written_in[script, language]``
    says whether the training texts of a language use a script. ``typical`` is the mean score of a trigram in
    the training texts of each language, ``unseen`` the score of one that is not in them."""

    languages: list[str]
    scores: np.ndarray
    written_in: np.ndarray
    typical: np.ndarray
    unseen: np.ndarray


def _words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """For each code point its trigram bucket and whether it is a letter; for each word its start, end,
    script and text."""
    codes, text_ends = code_points(texts)
    inside = letters()[codes]
    starts, ends = runs(inside)
    marked = np.where(inside, codes, 0).astype(np.uint64)  # 0 marks both ends of a word
    before, after = np.roll(marked, 1), np.roll(marked, -1)
    grams = mix((before << np.uint64(42)) | (marked << np.uint64(21)) | after) % np.uint64(BUCKETS)
    script = _SCRIPT_OF_BLOCK[np.searchsorted(_STARTS, codes[starts], "right") - 1]
    return grams.astype(np.int64), inside, starts, ends, script, np.searchsorted(text_ends, starts, "right")


def train(docs: DataFrame, text_col: str, lang_col: str, texts_per_language: int = 2_000) -> LanguageModel:
    """Learn a model from labelled texts.

    Fits on a sample of about ``texts_per_language`` texts of each language, drawn at random; languages with fewer texts use them all. Rows without text or language teach nothing.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(counts)
    if not languages:
        none = np.zeros(0)
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool), none, none)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / counts[k]))))
    sample = labelled.where(F.rand(17) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lang = np.array(batch.column("lang").to_pylist(), object)
            grams, inside, starts, _, script, text = _words(texts_of(batch, "text"))
            letter_text = text[np.searchsorted(starts, np.flatnonzero(inside), "right") - 1]
            for name in set(lang):
                bucket, n = np.unique(grams[inside][lang[letter_text] == name], return_counts=True)
                kind, m = np.unique(script[lang[text] == name], return_counts=True)
                items = np.concatenate([bucket, -1 - kind])
                yield pa.record_batch([[name] * len(items), items, np.concatenate([n, m])], ["lang", "item", "n"])

    rows = sample.mapInArrow(count, "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n").alias("n"))
    seen = np.zeros((BUCKETS, len(languages)), np.float32)
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    place = {name: k for k, name in enumerate(languages)}
    for lang, item, n in rows.toLocalIterator():  # at most BUCKETS rows per language
        table, at = (seen, item) if item >= 0 else (scripts, -1 - item)
        table[at, place[lang]] = n
    total = seen.sum(0, dtype=np.float64) + 0.5 * BUCKETS
    scores = np.log((seen + 0.5) / total).astype(np.float32)
    unseen = np.log(0.5 / total)
    typical = unseen + (seen * (scores - unseen)).sum(0) / np.maximum(seen.sum(0, dtype=np.float64), 1)
    return LanguageModel(languages, scores, scripts > 0.01 * scripts.sum(0), typical, unseen)


def best_labels(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """Label each word so that the sum of ``scores[word, label]`` less ``penalty`` for each change of label is
    greatest within each text. Words are in order; all texts take their first step together, then their second."""
    firsts = np.flatnonzero(np.diff(text, prepend=-1))
    lengths = np.diff(firsts, append=len(text))
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    value = scores[firsts].copy()
    switched, origin = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int64)
    for step, n in enumerate(active[1:], 1):
        word, now = firsts[:n] + step, value[:n]
        top = now.argmax(1)
        change = now[np.arange(n), top][:, None] - penalty
        switched[word], origin[word] = change > now, top
        value[:n] = np.maximum(change, now) + scores[word]
    labels, current = np.zeros(len(scores), np.int64), value.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        word = firsts[:n] + step
        labels[word] = now = current[:n]
        current[:n] = np.where(switched[word, now], origin[word], now)
    return labels


def identify(model: LanguageModel, texts: list[str], penalty: float = SWITCH_PENALTY) -> pa.StructArray:
    """For each text its ``lang``, the share of its letters in that language (``score``), how well its words
    ``fit`` the languages of their spans, and its ``spans`` (start and end in characters, lang).

    The fit is about 1 if the words' trigrams are as usual as in the training texts, and 0 if none of them is
    known. A text without letters is ``und`` with score and fit 0 and no spans.
    """
    grams, _, starts, ends, script, text = _words(texts)
    count = len(model.languages)
    labels, fit = np.zeros(0, np.int64), np.zeros(len(texts))
    if count and len(starts):
        sums = np.add.reduceat(model.scores[grams], np.stack([starts, ends], 1).ravel())[::2]
        possible = model.written_in[script]
        sums[~possible & possible.any(1)[:, None]] += IMPOSSIBLE
        labels = best_labels(sums - sums.max(1)[:, None], text, penalty)
        size = ends - starts
        known = np.bincount(text, sums[np.arange(len(labels)), labels] - size * model.unseen[labels], len(texts))
        usual = np.bincount(text, size * (model.typical - model.unseen)[labels], len(texts))
        fit = np.maximum(known, 0) / np.maximum(usual, 1e-9)
    else:
        starts, ends, text = starts[:0], ends[:0], text[:0]
    amount = np.zeros((len(texts), max(count, 1)))
    np.add.at(amount, (text, labels), ends - starts)
    total = amount.sum(1)
    names = np.array([*model.languages, UNDETERMINED], object)
    lang = names[np.where(total > 0, amount.argmax(1), count)]
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    last = np.append(new[1:], len(text)) - 1 if len(new) else new
    text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])[text[new]]
    spans = pa.StructArray.from_arrays(
        [
            pa.array(starts[new] - text_start, pa.int32()),
            pa.array(ends[last] - text_start, pa.int32()),
            pa.array(names[labels[new]], pa.string()),
        ],
        ["start", "end", "lang"],
    )
    offsets = np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            pa.array(lang, pa.string()),
            pa.array(amount.max(1) / np.maximum(total, 1)),
            pa.array(fit),
            pa.ListArray.from_arrays(pa.array(offsets), spans),
        ],
        ["lang", "score", "fit", "spans"],
    )


def language_of(spark: SparkSession, model: LanguageModel, text: Column | str, penalty: float = SWITCH_PENALTY) -> Column:
    """:func:`identify` as a column: struct of ``lang``, ``score``, ``fit`` and ``spans``. Null text is ``und``."""
    shared = spark.sparkContext.broadcast(model)  # its size is fixed by BUCKETS and the number of languages

    @F.arrow_udf("lang string, score double, fit double, spans array<struct<start: int, end: int, lang: string>>")
    def found(column: pa.Array) -> pa.Array:
        return by_slices(column, lambda texts: identify(shared.value, texts, penalty))

    return found(text)


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_fit: float = 0.55) -> DataFrame:
    """``docs`` without the texts whose language cannot be told: those that have no letters, and those whose
    words fit the languages of their spans less than ``least_fit``. How many languages a text mixes does not
    matter. The model is trained on the labelled rows of ``docs``; if they teach nothing, all rows stay."""
    model = train(docs, text_col, lang_col)
    if not model.written_in.any():
        return docs
    found = language_of(docs.sparkSession, model, F.col(text_col))
    told = (F.col("_found.lang") != UNDETERMINED) & (F.col("_found.fit") >= least_fit)
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), found.alias("_found"))
    return packed.where(told).select("_row.*")
