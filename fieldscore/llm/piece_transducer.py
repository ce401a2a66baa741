"""SentencePiece encoding and decoding by paths through the pieces that match a text.

The text is first normalised. In a unigram model each matching piece is an arc over the text's characters that
weighs its negative log-probability, and the tropical-semiring shortest path spells the encoding. A byte-pair
model allows or forbids pieces side by side: a sequence is the encoding exactly if each two neighbours encode to
themselves, and a search that turns back at forbidden pairs finds it. Characters on the path that are no piece
are then spelled in bytes.
"""

from __future__ import annotations

import functools
import gc
import math
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fieldscore.llm.storage import slices, texts_of
from fieldscore.llm.word_cache import WordMemory

SPACE = "▁"
UNKNOWN_PENALTY = 10.0  # how much worse an unknown character is than the worst piece
MOST_PAIRS = 600_000  # pairs of pieces whose result is kept; a bound on memory that never changes results


class PieceTransducer:
    """Encodes and decodes with the vocabulary of a SentencePiece model file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.rules = proto.normalizer_spec
        self.byte_pair = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.processor = SentencePieceProcessor(model_proto=model) if self.rules.precompiled_charsmap else None
        self.pieces = [p.piece for p in proto.pieces]
        usable = (kinds.NORMAL, kinds.USER_DEFINED)
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in usable}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type in usable}
        names = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.bytes = [names[f"<0x{b:02X}>"] for b in range(256)] if names else []
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}
        self.unknown_id = next((i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN), 0)
        silent = {i for i, p in enumerate(proto.pieces) if p.type in (kinds.CONTROL, kinds.UNKNOWN)}
        self.longest = max(map(len, self.ids), default=1)
        self.reach: dict[str, int] = {}  # length of the longest piece that begins with two characters
        for p in self.ids:
            self.reach[p[:2]] = max(len(p), self.reach.get(p[:2], 0))
        self.unknown_weight = UNKNOWN_PENALTY - min(self.scores.values(), default=0.0)
        # Where no piece has a space after another character, a word never depends on the one before; nor do
        # the parts around a line break that is in no piece.
        words = all(SPACE not in p.lstrip(SPACE) for p in self.ids)
        lines = not any("\n" in p for p in self.ids)
        self.parts = re.compile(rf"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n" if words and lines else r"(?s).+")
        self.spelling = [
            bytes([self.byte_of[i]]) if i in self.byte_of else b"" if i in silent else p.encode()
            for i, p in enumerate(self.pieces)
        ]
        self.words = WordMemory(lambda words: map(self._word_ids, words))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, bool], list[tuple[str, float]]] = {}

    def normalise(self, text: str) -> str:
        """The text as the pieces see it."""
        if self.processor:
            return self.processor.normalize(text)
        if self.rules.remove_extra_whitespaces:
            text = " ".join(part for part in text.split(" ") if part)
        if text and self.rules.add_dummy_prefix:
            text = " " + text
        return text.replace(" ", SPACE) if self.rules.escape_whitespaces else text

    def _merged(self, text: str) -> list[str]:
        """What merging the best-scored pair of neighbours, again and again, makes of a short text."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores.get(a + b, -math.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            best, k = min(found)
            if best == math.inf:
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _edge(self, piece: str, right: bool) -> list[tuple[str, float]]:
        """The symbols that stand at one edge of a piece while it is merged, each with the score of the merge
        that ends it. Empty if merging does not yield the piece."""
        if (edge := self.edges.get((piece, right))) is None:
            parts, edge = list(piece), []
            while len(parts) > 1:
                found = [(-self.scores.get(a + b, -math.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
                best, k = min(found)
                if best == math.inf:
                    break
                if k == (len(parts) - 2 if right else 0):
                    edge.append((parts[-1 if right else 0], -best))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            edge = [*edge, (piece, -math.inf)] if len(parts) == 1 else []
            self.edges[piece, right] = edge
        return edge

    def _may_join(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are: nothing merges across the border between them."""
        if not left:
            return bool(self._edge(right, False))
        if (allowed := self.pairs.get((left, right))) is None:
            ours, theirs = self._edge(left, True), self._edge(right, False)
            if left[0] == right[-1] == SPACE:  # runs of spaces, whose scores tie
                allowed = self._merged(left + right) == [left, right]
            else:
                allowed = bool(ours and theirs) and not any(
                    (score := self.scores.get(a + b)) is not None and score > a_ends and score >= b_ends
                    for a, a_ends in ours
                    for b, b_ends in theirs
                )
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = allowed
        return allowed

    def _finite_path(self, text: str) -> list[str]:
        """The pieces along the only path of finite weight, for a byte-pair model.

        Each beginning of a text has one encoding, so at most one path reaches each place, and a place from
        which the search had to turn back need not be visited again.
        """
        path, at, dead, size = [""], 0, set(), len(text)
        length = self.longest
        while at < size:
            for end in range(min(at + min(length, self.reach.get(text[at : at + 2], 1)), size), at, -1):
                piece = text[at:end]
                if (piece in self.scores or end == at + 1) and end not in dead and self._may_join(path[-1], piece):
                    path.append(piece)
                    at, length = end, self.longest
                    break
            else:
                dead.add(at)
                length = len(path[-1]) - 1
                at -= len(path.pop())
        return path[1:]

    def shortest_path(self, text: str) -> list[str]:
        """The pieces along the lightest path through the lattice of a normalised text."""
        if self.byte_pair:
            return self._finite_path(text)
        size = len(text)
        weight, before = [0.0] + [math.inf] * size, [0] * (size + 1)
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if piece in self.scores:
                    own = -self.scores[piece]
                elif end - start == 1:
                    own = self.unknown_weight
                else:
                    continue
                if weight[start] + own < weight[end]:
                    weight[end], before[end] = weight[start] + own, start
        path, end = [], size
        while end:
            path.append(text[before[end] : end])
            end = before[end]
        return path[::-1]

    def _word_ids(self, word: str) -> bytes:
        out: list[int] = []
        for piece in self.shortest_path(word):
            if (known := self.ids.get(piece)) is not None:
                out.append(known)
            else:
                out += [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown_id]
        return array("i", out).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        parts = [self.parts.findall(self.normalise(t)) for t in texts]
        self.words.learn(set().union(*parts))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, p)), np.int32) for p in parts]

    def decode(self, ids: Sequence[int]) -> str:
        """The text that the ids spell; bytes that are not UTF-8 become replacement characters."""
        text = b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")
        if self.rules.escape_whitespaces:
            text = text.replace(SPACE, " ")
        return text[1:] if self.rules.add_dummy_prefix and text.startswith(" ") else text


@functools.cache
def transducer(path: str) -> PieceTransducer:
    """The transducer of a model file; one per Python worker."""
    with open(path, "rb") as f:
        return PieceTransducer(f.read())


def encode_documents(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", keep_words: bool = True
) -> DataFrame:
    """Encode every text with the model file at the path ``model``, which every executor has.

    One row per input row: ``id``, ``pieces`` (array of token ids) and ``restored``, whether decoding them
    gives the text back. It does for all texts but those that hold the space mark ``▁`` itself, or that the
    model's normaliser rewrites. Null text counts as empty and has no pieces. Other columns are ignored.

    Workers keep the encoder and the words that it has met for their next task. Without ``keep_words`` they drop both
    after each task, which takes longer but leaves the memory to the jobs that follow.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = transducer(model)
        for batch in slices(batches, "text", 2_000_000):
            texts = texts_of(batch, "text")
            ids = pieces.encode(texts)
            restored = [pieces.decode(i.tolist()) == t for i, t in zip(ids, texts)]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(restored)], ["id", "pieces", "restored"])
        if not keep_words:
            transducer.cache_clear()
            del pieces
            gc.collect()  # the encoder and its words refer to each other
            pa.system_memory_pool().release_unused()

    kind = docs.schema[id_col].dataType.simpleString()
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return named.mapInArrow(encode, f"id {kind}, pieces array<int>, restored boolean")
