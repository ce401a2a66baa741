"""Removing personal data, and the terms that would give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are the protected entities. A term that the
corpus mostly shows beside one of them reveals it even when the entity itself is blanked out. How much it
reveals is measured from co-occurrence: the pointwise mutual information of term and entity, as a share of
the entity's own information. Terms above one threshold are generalised, above another removed, wherever they
stand in a document that holds the entity.
"""

from __future__ import annotations

import bisect
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscore.llm.storage import by_slices, row_key, saved, slices, texts_of
from fieldscore.llm.text_arrays import code_points, hash_runs, letters, mix, runs

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# What precedes or follows a match keeps each search linear in the text; neither changes what is found.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = regex.compile(r"\p{L}{3,}")

CONTEXT = 10  # words on each side of an entity that count as its context
LEAST_DOCUMENTS = 3  # with term and entity side by side; with fewer, chance would look like disclosure
GENERALISE, REMOVE = 0.8, 0.95  # share of the entity's information that a term may reveal
SLOTS = 1 << 22  # size of the filter that spares counting words which are in no context


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data in a text, by kind and start."""
    out, last = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            out.append(("email", start, m.end()))
            last = m.end()
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) < 4 and int(p) < 256 for p in parts):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


def free_terms(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Start and end of each term of a text that touches none of the spans in ``taken``."""
    spans, at, reached, out = sorted(taken), 0, 0, []
    for start, end in (m.span() for m in TERM.finditer(text)):
        while at < len(spans) and spans[at][0] < end:
            reached, at = max(reached, spans[at][1]), at + 1
        if reached <= start:
            out.append((start, end))
    return out


def contexts(text: str, found: list[tuple[str, int, int]]) -> list[dict]:
    """The terms around each entity of a text."""
    if not found:
        return []
    free = free_terms(text, [(s, e) for _, s, e in found])
    starts, out = [s for s, _ in free], []
    for kind, start, end in found:
        at = bisect.bisect_left(starts, start)
        for s, e in free[max(0, at - CONTEXT) : at + CONTEXT]:
            out.append({"entity": f"{kind}:{text[start:end]}", "term": text[s:e].lower()})
    return out


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
CONTEXT_TERM = pa.struct([("entity", pa.string()), ("term", pa.string())])
PLACES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
FOUND = pa.struct([("spans", pa.list_(SPAN)), ("contexts", pa.list_(CONTEXT_TERM))])


FOUND_TYPE = "spans array<struct<kind: string, start: int, end: int>>, contexts array<struct<entity: string, term: string>>"


def _find(column: pa.Array) -> pa.Array:
    def rows(texts: list[str]) -> pa.Array:
        found = [entities(t) for t in texts]
        spans = [[dict(zip(("kind", "start", "end"), x)) for x in f] for f in found]
        return pa.array([{"spans": s, "contexts": contexts(t, f)} for s, t, f in zip(spans, texts, found)], FOUND)

    return by_slices(column, rows)


def term_hashes(terms: list[str]) -> np.ndarray:
    """The hashes by which :func:`documents_with` counts terms."""
    codes, ends = code_points(terms)
    return hash_runs(codes, np.concatenate([[0], ends[:-1]]), ends - 1).view(np.int64)


def _hash(column: pa.Array) -> pa.Array:
    return by_slices(column, lambda terms: pa.array(term_hashes(terms)))


def term_filter(hashes: DataFrame) -> Broadcast:
    """One bit for each slot, set where a term in ``hashes`` falls into it."""
    slots = hashes.select(F.pmod("hash", F.lit(SLOTS)).cast("int")).distinct().toArrow()  # at most SLOTS numbers
    wanted = np.zeros(SLOTS, bool)
    wanted[slots.column(0).to_numpy()] = True
    return hashes.sparkSession.sparkContext.broadcast(np.packbits(wanted))


def documents_with(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """In how many texts each term occurs (``hash``, ``documents``), for at least the terms in ``hashes``."""
    shared = term_filter(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).view(bool)
        for batch in slices(batches, "text"):
            codes, text_ends = code_points(texts_of(batch, "text"))
            starts, ends = runs(letters()[codes])
            words = hash_runs(codes, starts, ends)
            kept = wanted[words.view(np.int64) % SLOTS]
            words, text = words[kept], np.searchsorted(text_ends, starts[kept], "right")
            _, first = np.unique(words ^ mix(text.astype(np.uint64)), return_index=True)  # once per text
            found, n = np.unique(words[first].view(np.int64), return_counts=True)
            yield pa.record_batch([found, n], ["hash", "documents"])

    return texts.mapInArrow(count, "hash long, documents long").groupBy("hash").agg(F.sum("documents").alias("documents"))


def revealing_terms(near: DataFrame, texts: DataFrame, documents: int, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Pairs of ``entity`` and ``term`` whose disclosure reaches ``GENERALISE``, with that ``disclosure``.

    ``near`` has a row for each term in an entity's context in each document (``row``). An entity found in
    every document carries no information, so nothing reveals it.
    """
    together = near.select("row", "entity", "term").distinct()
    pairs = together.groupBy("entity", "term").agg(F.count("*").alias("both")).where(F.col("both") >= least_documents)
    alone = together.select("row", "entity").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    pairs = saved(pairs.join(alone, "entity").withColumn("hash", F.arrow_udf(_hash, "long")("term")), "entity-terms")
    known = pairs.join(documents_with(texts, pairs), "hash")
    share = f"1 - ln(greatest(documents, both) / both) / nullif(ln({documents} / with_entity), 0)"
    return known.withColumn("disclosure", F.expr(share)).where(F.col("disclosure") >= GENERALISE)


def places_of(hashes: DataFrame, found: DataFrame) -> DataFrame:
    """Where each term stands outside personal data (``row``, ``term``, ``places``), for at least the terms in
    ``hashes``. ``found`` has the ``row``, ``text`` and ``spans`` of personal data of each document."""
    shared = term_filter(hashes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).view(bool)
        for batch in slices(batches, "text"):
            texts = texts_of(batch, "text")
            terms = list({term.lower() for text in texts for term in TERM.findall(text)})
            kept = {terms[k] for k in np.flatnonzero(wanted[term_hashes(terms) % SLOTS])}
            rows, names, places = [], [], []
            for row, text, spans in zip(batch.column("row").to_pylist(), texts, batch.column("spans").to_pylist()):
                own: dict[str, list[dict]] = {}
                for start, end in free_terms(text, [(s["start"], s["end"]) for s in spans]):
                    if (term := text[start:end].lower()) in kept:
                        own.setdefault(term, []).append({"start": start, "end": end})
                rows += [row] * len(own)
                names += own.keys()
                places += own.values()
            columns = [pa.array(rows, pa.int64()), pa.array(names, pa.string()), pa.array(places, PLACES)]
            yield pa.record_batch(columns, ["row", "term", "places"])

    return found.mapInArrow(find, "row long, term string, places array<struct<start: int, end: int>>")


def find_disclosures(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """Spans of personal data and of the terms that reveal it, for every document.

    One row per input row: ``id``; ``spans``, personal data by kind (in the order of ``KINDS``) and start;
    ``terms``, spans of kind ``generalise`` or ``remove`` by start; ``_key`` and ``_key2``. Positions count
    characters, the end is exclusive. A term reveals an entity only if they stand side by side in at least
    ``least_documents`` documents. Null text counts as empty. An empty table gives an empty result. Other
    columns are ignored.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *row_key(id_col, text_col))
    searched = read.select(
        F.monotonically_increasing_id().alias("row"), "id", "text", "_key", "_key2", F.arrow_udf(_find, FOUND_TYPE)("text").alias("found")
    )
    with_data = F.when(F.size("found.spans") > 0, F.col("text"))  # other texts are not read again
    found = saved(searched.withColumn("text", with_data), "personal-data")
    near = found.select("row", F.explode("found.contexts").alias("near")).select("row", "near.*")
    revealing = revealing_terms(near, read.select("text"), found.count(), least_documents).select("entity", "term", "hash", "disclosure")
    revealing = saved(revealing, "revealing-terms")
    places = places_of(revealing, found.where("text is not null").select("row", "text", "found.spans"))
    kind = F.when(F.max("disclosure") >= REMOVE, "remove").otherwise("generalise")
    # By term first: a revealing term seldom stands in a document without the entity, so few pairs are made in vain.
    terms = (
        places.join(revealing.drop("hash"), "term")
        .join(near.select("row", "entity").distinct(), ["row", "entity"], "left_semi")
        .groupBy("row", "term")
        .agg(kind.alias("kind"), F.any_value("places").alias("places"))
        .select("row", "kind", F.explode("places").alias("place"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place.start", "place.end", "kind"))).alias("terms"))
    )
    none = F.array().cast("array<struct<start: int, end: int, kind: string>>")
    return found.join(terms, "row", "left").select(
        "id", F.col("found.spans").alias("spans"), F.coalesce("terms", none).alias("terms"), "_key", "_key2"
    )


def sanitise(text: str, spans: list[dict], terms: list[dict]) -> str:
    """The text with personal data replaced by its kind, revealing terms by their first letter or by nothing."""
    out, at = [], 0
    for span in sorted([*spans, *terms], key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            kind = span["kind"]
            shown = "" if kind == "remove" else f"{text[span['start']]}…" if kind == "generalise" else f"[{kind}]"
            out += [text[at : span["start"]], shown]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def _sanitise(text: pa.Array, spans: pa.Array, terms: pa.Array) -> pa.Array:
    rows = zip(text.to_pylist(), spans.to_pylist(), terms.to_pylist())
    return pa.array([None if t is None else sanitise(t, s or [], x or []) for t, s, x in rows], pa.string())


def sanitise_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing terms blanked out in the text column."""
    found = find_disclosures(docs, id_col, text_col).dropDuplicates(["_key", "_key2"]).drop("id")
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), *row_key(id_col, text_col))
    clean = F.arrow_udf(_sanitise, "string")(F.col(f"_row.`{text_col}`"), F.col("spans"), F.col("terms"))
    return packed.join(found, ["_key", "_key2"]).select(F.col("_row").withField(f"`{text_col}`", clean).alias("_row")).select("_row.*")
