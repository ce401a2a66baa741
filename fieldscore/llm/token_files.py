"""Token ids as flat binary files that training jobs can memory-map.

A token store is a folder of pairs of files, one pair per partition of the corpus:

- ``<name>.ids``: the token ids of all its documents, little-endian unsigned 16 or 32 bits;
- ``<name>.idx``: 64-bit pairs (document id, end of the document as a count of ids within the file).

The store's manifest, a small Parquet table, lists the files in document order with the number of ids
before each file. A file's base plus an offset in it is a position in the whole corpus.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscore.llm.sharding import partition_bases
from fieldscore.llm.storage import new_folder, open_store, saved, slices, texts_of
from fieldscore.llm.word_cache import WORD_START, WordMemory

FILES = "part int, name string, docs bigint, ids bigint, bytes_per_id int"
MOST_TASKS = 10_000  # that read a store back
NO_ID = np.iinfo(np.int64).min  # stands for a null document id


# Byte-level BPE cuts words into runs of letters, digits or marks, each with the space before it, and encodes every run by
# itself. These are the runs of Latin letters, ASCII digits and common marks, and single line breaks between them. English
# endings after an apostrophe are runs of their own.
KINDS = ["[A-Za-zÀ-ÖØ-öø-ɏ]+", "[0-9]+", r"""[]!"#$%&'()*+,./:;=?@[\\^_`{}~-]+"""]
RUN = re.compile("|".join(["'(?:[stmd]|re|ve|ll)", *(f" ?{kind}" for kind in KINDS), r"(?<=\S)\n(?=\S)"]))


def run_encoder(tokenizer) -> Callable[[str], list[int]] | None:
    """A function that gives the token ids of a run from the tokenizer's model alone, without the costly search for runs;
    None if the tokenizer changes or cuts texts in a way of its own."""
    from tokenizers.pre_tokenizers import ByteLevel

    cut = tokenizer.pre_tokenizer
    usual = isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and tokenizer.normalizer is None
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    if not usual or any("".join(RUN.findall(text)) == text for text in added):
        return None
    as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    shown = {ord(c): as_bytes(c)[0][0] for c in map(chr, range(ord("ɏ") + 1))}
    tokenize, space = tokenizer.model.tokenize, shown[ord(" ")]

    def encode(run: str) -> list[int]:
        plain = run.isascii() and run != "\n"
        return [t.id for t in tokenize(run.replace(" ", space) if plain else run.translate(shown))]

    return encode


class BytePairEncoder:
    """Encodes texts with a byte-level BPE vocabulary file, as bytes of unsigned integers of type ``dtype``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a Spark task of its own
        tokenizer = Tokenizer.from_file(path)
        small = tokenizer.get_vocab_size() <= 1 << 16
        self.dtype = np.dtype("<u2" if small else "<u4")

        run_ids, kind = run_encoder(tokenizer), "H" if small else "I"
        runs = WordMemory(lambda new: (array(kind, run_ids(run)).tobytes() for run in new), 100_000_000)
        self.runs = runs if run_ids else None

        def encode(words: list[str]) -> Iterator[bytes]:
            cut = [RUN.findall(w) if run_ids else [] for w in words]
            cut = [parts if "".join(parts) == w else None for parts, w in zip(cut, words)]
            runs.learn(set().union(*filter(None, cut)))
            others = [w for w, parts in zip(words, cut) if parts is None]
            found = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
            for parts in cut:
                yield array(kind, next(found).ids).tobytes() if parts is None else b"".join(map(runs.__getitem__, parts))

        self.first = WordMemory(encode, 20_000_000)  # a text's first word has no space before it
        self.later = WordMemory(lambda words: encode([" " + w for w in words]), 60_000_000)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text. Texts of runs alone are put together from those, others from their words."""
        if self.runs is None:
            return self.by_words(texts)
        cut = [RUN.findall(text) for text in texts]
        cut = [parts if "".join(parts) == text else None for parts, text in zip(cut, texts)]
        others = iter(self.by_words([text for text, parts in zip(texts, cut) if parts is None]))
        self.runs.learn(set().union(*filter(None, cut)))
        known = self.runs.__getitem__
        return [next(others) if parts is None else b"".join(map(known, parts)) for parts in cut]

    def by_words(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, put together from those of its words."""
        first, later = [], []
        for text in texts:
            word, *words = WORD_START.split(text)
            first.append(word)
            later.append(words)
        self.first.learn(set(first))
        self.later.learn(set().union(*later))
        known = self.later.__getitem__
        return [self.first[word] + b"".join(map(known, words)) for word, words in zip(first, later)]


@functools.cache
def encoder_of(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file; one per Python worker."""
    return BytePairEncoder(path)


def write_token_files(
    docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[str, DataFrame]:
    """Encode every text, append ``end_id``, and write a token store in ascending document order.

    Returns the store's folder and its manifest. Null text counts as empty. Null ids come first, and
    documents that share an id are ordered by a hash of their text. Each attempt of a task writes files of its own and
    the manifest names those of the attempt that counted, so lost executors leave the store whole.
    """
    folder = new_folder(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        store, path = open_store(folder)
        store.create_dir(path)
        name, width = uuid.uuid4().hex, encoder.dtype
        end, count, total = np.array([end_id], width).tobytes(), 0, 0
        with store.open_output_stream(f"{path}/{name}.ids") as ids, store.open_output_stream(f"{path}/{name}.idx") as idx:
            for batch in slices(batches, "text", 6_000_000):
                encoded = encoder.encode(texts_of(batch, "text"))
                ends = total + np.cumsum([len(e) // width.itemsize + 1 for e in encoded], dtype=np.int64)
                keys = batch.column("id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
                idx.write(np.stack([keys, ends], axis=1).astype("<i8").tobytes())
                ids.write(end.join([*encoded, b""]))
                count, total = count + len(encoded), int(ends[-1])
        row = [TaskContext.get().partitionId(), name, count, total, width.itemsize]
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "name", "docs", "ids", "bytes_per_id"), row))], FILE_SCHEMA)

    order = ["id", "hash"]
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    ordered = read.repartitionByRange(*order).sortWithinPartitions(*order)
    files = saved(ordered.mapInArrow(write, FILES), "token-files")
    return folder, saved(partition_bases(files.where("docs > 0"), "part", "ids"), "token-manifest")


FILE_SCHEMA = pa.schema(
    [("part", pa.int32()), ("name", pa.string()), ("docs", pa.int64()), ("ids", pa.int64()), ("bytes_per_id", pa.int32())]
)


def mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file of the store as an array: memory-mapped on a mounted file system, read whole from other stores."""
    store, path = open_store(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.frombuffer(pa.memory_map(f"{path}/{name}").read_buffer(), dtype)
    with store.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.read_buffer(), dtype)


def read_token_index(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Read a token store back: per document ``id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                ids = mapped(folder, f"{f['name']}.ids", f"<u{f['bytes_per_id']}")
                index = mapped(folder, f"{f['name']}.idx", "<i8").reshape(-1, 2)
                ends = index[:, 1]
                starts = np.concatenate([[0], ends[:-1]])
                crc = [zlib.crc32(ids[a:b].astype("<u4", copy=False)) for a, b in zip(starts.tolist(), ends.tolist())]
                keys = pa.array(index[:, 0], mask=index[:, 0] == NO_ID)
                columns = [keys, pa.array(starts + f["base_ids"]), pa.array(ends - starts), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_tokens", "ids_crc32"])

    files = manifest.repartition(max(1, min(MOST_TASKS, manifest.count())), "name")  # a number, or tiny rows share a task
    return files.mapInArrow(read, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
