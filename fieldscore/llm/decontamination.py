"""Finding benchmark passages in documents.

Test items are cut into windows of consecutive words. One Aho-Corasick automaton over all windows reads each
normalised text once and reports every window in it; hits are mapped back to the original text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscore.llm.storage import by_slices

WINDOW = 13  # words
#: Letters A-Z in lower case; all other ASCII characters but digits and a-z part words, as does a space.
NORMALISE = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
BLOCK = 2_000_000  # bytes of benchmark text per automaton


def normalised(text: str) -> str:
    """The text's words, each with a space on both sides; one character per UTF-8 byte."""
    return (b" " + b" ".join(text.encode().translate(NORMALISE).split()) + b" ").decode("latin-1")


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> list[list[tuple[str, str]]]:
    """Item ids and normalised texts in blocks of bounded size. Items without words are left out."""
    blocks, size = [[]], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = normalised(text or "")
        if words.strip():
            if size > BLOCK:
                blocks, size = [*blocks, []], 0
            blocks[-1].append((item or "", words))
            size += len(words)
    return blocks


@functools.lru_cache(maxsize=1)  # with one block, as is usual, the worker keeps its automaton
def _automaton(shared: Broadcast, block: int, window: int) -> ahocorasick.Automaton | None:
    """Maps each window of the block's items to its number of words and the items that have it."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in shared.value[block]:
        words = text.strip(" ").split(" ")  # some bytes of longer characters would count as white space
        for i in range(max(1, len(words) - window + 1)):
            part = words[i : i + window]
            found.setdefault(f" {' '.join(part)} ", (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for key, value in found.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton if found else None


def _original_spans(text: str, covered: np.ndarray) -> Iterator[dict]:
    """Start and end, in characters of the original text, of each run of covered words."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.encode().translate(NORMALISE))]
    raw = text.encode()
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
    for first, after in zip(edges[::2], edges[1::2]):
        start, end = words[first][0], words[after - 1][1]
        yield {"start": len(raw[:start].decode()), "end": len(raw[:end].decode())}


def scan(texts: list[str], automata: list[ahocorasick.Automaton]) -> list[dict]:
    """For each text its words, how many of them lie in a benchmark window, those spans, and the items found."""
    out = []
    for text in texts:
        words = normalised(text)
        hits = [hit for a in automata if a for hit in a.iter(words)]
        count = words.count(" ") - 1 if words.strip() else 0
        row = {"n_words": count, "n_hit": 0, "items": [], "spans": []}
        if hits:
            spaces = np.flatnonzero(np.frombuffer(words.encode("latin-1"), np.uint8) == 32)
            edges, items = np.zeros(count + 1, np.int64), set()
            for end, (length, found) in hits:
                after = int(np.searchsorted(spaces, end))
                edges[after - length] += 1
                edges[after] -= 1
                items |= found
            covered = np.cumsum(edges)[:count] > 0
            row |= {"n_hit": int(covered.sum()), "items": sorted(items), "spans": list(_original_spans(text, covered))}
        out.append(row)
    return out


FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def benchmark_hits(
    benchmark: DataFrame, text: Column | str, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> Column:
    """What a text shares with the benchmark, as a column of structs.

    ``n_words``; ``n_hit``: words inside any occurrence of a window of an item; ``items``: ids (as text) of
    items with such windows; ``spans`` of the original text. Items of fewer than ``window`` words are one
    window. Null text has no words, and an empty benchmark has no hits. The benchmark is a fixed set of
    tests, not a part of the corpus; workers hold its text and, while they read a batch, its automata.
    """
    blocks = benchmark_blocks(benchmark, item_id, item_text)
    shared = benchmark.sparkSession.sparkContext.broadcast(blocks)
    count = len(blocks)

    @F.arrow_udf("n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>")
    def found(column: pa.Array) -> pa.Array:
        automata = [_automaton(shared, k, window) for k in range(count)]
        return by_slices(column, lambda texts: pa.array(scan(texts, automata), FOUND))

    return found(text)


def is_contaminated(found: Column) -> Column:
    """Whether at least a twentieth of a text's words, and at least one, lie in benchmark windows."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without those that :func:`is_contaminated` marks."""
    packed = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("_row"), benchmark_hits(benchmark, docs[text_col]).alias("_found")
    )
    return packed.where(~is_contaminated(F.col("_found"))).select("_row.*")
