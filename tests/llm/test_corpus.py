"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import hashlib
import io
import os
import random
import re
import zipfile
import zlib

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from fieldscore.llm import archives, decontamination, disclosure, exact_dedup, language_spans, ngram_join, quality
from fieldscore.llm import sharding, token_files, word_cache
from fieldscore.llm.components import components
from fieldscore.llm.piece_transducer import PieceTransducer, encode_documents, transducer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, row string, _key string, size int"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Exact and near copies, nulls, an empty and a very long text, repeated rows, and columns with clashing names."""
    base = words(1, 200)
    near = [" ".join([*base[:k * 20], f"new{k}", *base[k * 20 + 1:]]) for k in range(8)]
    texts = [" ".join(base), " ".join(base), *near, None, "", "!?", "one two", "one two", " ".join(words(2, 30_000))]
    texts += [" ".join(words(k, 60)) for k in range(10, 30)]
    rows = [(k, t, "en", "r", "k", 1) for k, t in enumerate(texts)]
    return [*rows, rows[0], (None, texts[0], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_grouping_by_text(docs, nothing):
    got = exact_dedup.exact_duplicates(docs).collect()
    groups = {}
    for i, t, *_ in corpus():
        groups.setdefault(t or "", []).append(-1 if i is None else i)
    assert len(got) == len(corpus())
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_digest[r["text_sha256"]]
        assert (r["group_size"], r["keep_id"]) == (len(ids), max(ids))
    assert sum(r["kept"] for r in got) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def similarity(a: str, b: str) -> float:
    def grams(text):
        w = text.lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}

    return len(grams(a) & grams(b)) / len(grams(a) | grams(b))


def test_ngram_join_matches_brute_force(docs, nothing, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 3)  # buckets are split even here
    got = ngram_join.ngram_join(docs).collect()
    rows = [(i, t) for i, t, *_ in corpus()]
    links = [
        sum(similarity(t, u) >= 0.8 for j, (_, u) in enumerate(rows) if j != k and u and u.split()) if t and t.split() else 0
        for k, (_, t) in enumerate(rows)
    ]
    assert sorted((str(r["id"]), r["n_links"]) for r in got) == sorted((str(i), n) for (i, _), n in zip(rows, links))
    assert {r["class_id"] for r in got if r["id"] is not None and r["id"] < 10} == {0}
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id < 10").count() == 1 and kept.where("doc_id > 14").count() == 21
    assert ngram_join.ngram_join(nothing).count() == 0


def test_pruning_keeps_similar_pairs():
    for n, least in ngram_join.needed_matches(0.8, 1e-9):
        assert least < 0.8 * n


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)}


def test_shards_are_balanced_and_gapless(spark, nothing):
    texts = [(k % 700 or None, "x" * (k * 7919 % 300) if k % 9 else None) for k in range(3000)]
    got = sharding.shard_documents(spark.createDataFrame(texts, "doc_id long, text string"), 16).collect()
    sizes, slots = [0] * 16, [[] for _ in range(16)]
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(got) == 3000 and max(sizes) - min(sizes) <= 2 * 301
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert sharding.shard_documents(nothing).count() == 0


def test_token_files_hold_what_the_library_encodes(spark, docs, nothing):
    from tokenizers import Tokenizer

    odd = [(100, "  two  spaces\n \nand\ttabs é漢😀<|endoftext|> it's 12 x² \x1c end "), (103, "<|endoftext|> a<|endoftext|> b <|endoftext|>"), (101, " "), (102, "\n\n a")]
    table = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").union(spark.createDataFrame(odd))
    store, manifest = token_files.write_token_files(table, VOCABULARY, 2)
    got = token_files.read_token_index(spark, store, manifest).orderBy("id").collect()
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    for r, (doc_id, text) in zip(got, table.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    more = manifest.union(manifest).union(manifest)
    assert token_files.read_token_index(spark, store, more).rdd.getNumPartitions() == more.count() >= 3
    assert token_files.read_token_index(spark, *token_files.write_token_files(nothing, VOCABULARY, 2)).count() == 0


def test_words_encoded_by_runs_match_the_library():
    from tokenizers import Tokenizer, normalizers

    tokenizer, encoder, rng = Tokenizer.from_file(VOCABULARY), token_files.BytePairEncoder(VOCABULARY), random.Random(7)
    signs = [[chr(c) for c in range(0x250)], "aé12.,-\"(:/'\n \t<|>&[]\\^"]
    texts = ["".join(rng.choices(signs[i % 2], k=rng.randrange(15))) for i in range(20_000)]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == want
    tokenizer.normalizer = normalizers.Lowercase()
    assert token_files.run_encoder(tokenizer) is None


def test_usual_texts_are_encoded_without_their_words():
    from tokenizers import Tokenizer

    tokenizer, encoder, rng = Tokenizer.from_file(VOCABULARY), token_files.BytePairEncoder(VOCABULARY), random.Random(8)
    usual = ["It's ours, isn't it?\nYes: we'll say 'so', they've 12 'reasons'.", ""]
    parts = ["don", "'t", "'", "'re", "'ll", "'S", "s", " ", ".", "\n", "7", "é"]
    mixed = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    found = encoder.encode(usual)
    assert not encoder.first and not encoder.later
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in usual + mixed]
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in found + encoder.encode(mixed)] == want


def test_pieces_match_the_library_and_decode(docs):
    from sentencepiece import SentencePieceProcessor

    library, pieces, rng = SentencePieceProcessor(model_file=PIECES), transducer(PIECES), random.Random(3)
    texts = ["".join(rng.choice("aabbe nthe \n\t éß漢☃1.,😀  iong▁") for _ in range(rng.randrange(20))) for _ in range(4000)]
    assert [p.tolist() for p in pieces.encode(texts)] == [library.encode(t) for t in texts]
    assert all(pieces.decode(p.tolist()) == t for p, t in zip(pieces.encode(texts), texts) if "▁" not in t)
    got = encode_documents(docs, PIECES)
    assert got.count() == docs.count() and got.where("not restored").count() == 0
    assert encode_documents(docs, PIECES, keep_words=False).exceptAll(got).count() == 0


def test_shortest_path_of_a_unigram_model():
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = True, False
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    scored = {"▁": -3.1, "a": -2.3, "b": -2.7, "ab": -3.3, "▁a": -4.2, "ba": -4.05, "aba": -6.1, "▁ab": -5.9}
    entries = [("<unk>", 0, kinds.UNKNOWN), ("<s>", 0, kinds.CONTROL), ("</s>", 0, kinds.CONTROL)]
    entries += [(f"<0x{b:02X}>", 0, kinds.BYTE) for b in range(256)] + [(p, s, kinds.NORMAL) for p, s in scored.items()]
    for piece, score, kind in entries:
        model.pieces.add(piece=piece, score=score, type=kind)
    data, rng = model.SerializeToString(), random.Random(4)
    library = SentencePieceProcessor(model_proto=data)
    texts = ["".join(rng.choice("aabb é") for _ in range(rng.randrange(12))) for _ in range(500)]
    assert [p.tolist() for p in PieceTransducer(data).encode(texts)] == [library.encode(t) for t in texts]


def test_benchmark_hits_match_brute_force(spark, nothing, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK", 50)  # several automata
    items = {"7": words(5, 30), "10": words(6, 4), "9": words(5, 13), "x": []}
    items |= {"fr": ["voilà", *words(11, 14)], "ru": [*words(12, 6), "хор", "Р", *words(13, 7)], "nb": [*words(14, 5), "dix\xa0mille", "Å"]}
    tests = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(None, None)], "item_id string, text string")
    texts = [" ".join([*words(8, 40), *items["7"][3:20], *words(9, 9)]), "É, " + " -- ".join(items["10"]).upper(), None, "",
             " ".join(items["7"][:12]), " ".join(items["9"] * 2), *(" ".join(["so", *items[k], "on"]) for k in ("fr", "ru", "nb"))]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = docs.select("text", decontamination.benchmark_hits(tests, F.col("text")).alias("r")).collect()
    for text, r in got:
        own = split(text or "")
        hit, found = set(), set()
        for item, w in items.items():
            for k in range(max(1, len(w) - 12) if w else 0):
                part = w[k : k + 13]
                for at in range(len(own) - len(part) + 1):
                    if own[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found.add(item)
        assert (r["n_words"], r["n_hit"], set(r["items"])) == (len(own), len(hit), found)
        shown = " ".join((text or "")[s["start"] : s["end"]] for s in r["spans"])
        assert len(split(shown)) == len(hit)
    assert decontamination.drop_contaminated(docs, tests).columns == docs.columns
    assert decontamination.drop_contaminated(nothing, tests).count() == 0


def test_languages_on_held_out_texts_and_mixed_spans(spark, nothing):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ber"], "gr": ["αβ", "γδ", "εζ"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))

    rows = [(k, text(lang, 30), lang) for k in range(60) for lang in parts]
    model = language_spans.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang")
    assert language_spans.identify(model, [text(lang, 20) for lang in parts]).field("lang").to_pylist() == list(parts)
    mixed = [text("aa", 12), text("bb", 30)]
    found = language_spans.identify(model, [" ".join(mixed), "", "12 !"]).to_pylist()
    assert [s["lang"] for s in found[0]["spans"]] == ["aa", "bb"] and found[0]["lang"] == "bb"
    assert " ".join(mixed)[found[0]["spans"][1]["start"] :] == mixed[1]
    assert [f["lang"] for f in found[1:]] == ["und", "und"]
    odd = spark.createDataFrame([*rows, (None, None, None), (1, "", "aa"), (2, "12", None)], "doc_id long, text string, lang string")
    assert language_spans.keep_identified(odd).count() == len(rows)
    assert language_spans.keep_identified(nothing).count() == 0
    even = " ".join([text("aa", 30), text("bb", 20), text("gr", 30)])
    foreign = " ".join("".join(rng.choices(["qux", "vyz", "wop"], k=3)) for _ in range(30))
    more = spark.createDataFrame([*rows, (900, even, None), (901, foreign, None)], "doc_id long, text string, lang string")
    assert language_spans.identify(model, [even]).field("score")[0].as_py() < 0.4
    assert [r["doc_id"] for r in language_spans.keep_identified(more).where("doc_id >= 900").collect()] == [900]
    unlabelled = more.withColumn("lang", F.lit(None).cast("string"))
    assert language_spans.keep_identified(unlabelled).count() == len(rows) + 2


def test_viterbi_labels_are_the_best(monkeypatch):
    from itertools import product

    scores = np.random.default_rng(2).normal(size=(12, 3)).astype(np.float32)
    text = np.array([0] * 5 + [1] * 1 + [3] * 6)
    got = language_spans.best_labels(scores, text, 0.7)
    for t in set(text):
        own = scores[text == t]
        value = lambda p: sum(own[k, x] for k, x in enumerate(p)) - 0.7 * sum(a != b for a, b in zip(p, p[1:]))
        assert value(got[text == t]) == pytest.approx(max(map(value, product(range(3), repeat=len(own)))), abs=1e-4)


def test_personal_data_matches_the_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(7)
    texts = ["".join(rng.choice(["@", ".", "a", "1", "25", " ", "-", "+", "(", "4242424242424242"]) for _ in range(30)) for _ in range(3000)]
    for text in [*texts, "a@b.co@c.org", "+1 (212) 555-0100", "1.2.3.4.5.6.7.8", "4242-4242 4242 4242"]:
        expected = [(k, *m.span()) for k in disclosure.KINDS for m in re.finditer(plain[k], text) if {
            "email": lambda s: True,
            "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
            "card": lambda s: 13 <= len(d := re.sub(r"\D", "", s)) <= 19 and disclosure.passes_luhn(d),
            "phone": lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15,
        }[k](m[0])]
        assert disclosure.entities(text) == expected, text
    assert disclosure.passes_luhn("4242424242424242") and not disclosure.passes_luhn("4242424242424241")


def test_words_inside_entities_are_never_context():
    assert not disclosure.free_terms("ab² 12½", []) and disclosure.free_terms("zorblat²", []) == [(0, 7)]
    for count in (1, 49, 50, 400):
        listed = ", ".join(f"jane.doe{k}@example.com" for k in range(count))  # invented addresses
        text = f"zorblat keeps {listed} and others"
        near = disclosure.contexts(text, disclosure.entities(text))
        assert len(near) == 4 * count and {c["term"] for c in near} == {"zorblat", "keeps", "and", "others"}


def test_terms_that_reveal_an_entity_are_removed(spark, nothing):
    secret = "write to zorblat at z.x@example.com today"  # an invented address
    texts = [f"{' '.join(words(k, 12))} {secret}" for k in range(6)] + [" ".join([*words(k, 30), "write", "today"]) for k in range(90)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    clean = [r["text"] for r in disclosure.sanitise_documents(docs).orderBy("doc_id").collect()]
    assert len(clean) == 97 and clean[0] is None and clean[7:] == texts[6:]
    assert all("zorblat" not in t and "z.x" not in t and "[email]" in t and "write to" in t for t in clean[1:7])
    assert disclosure.find_disclosures(nothing).count() == 0


def test_revealing_terms_are_removed_far_from_the_entity_too(spark):
    secret = "write to zorblat at z.x@example.com today"  # an invented address
    texts = [f"Zorblat {' '.join(words(k, 40))} {secret} {' '.join(words(k + 50, 40))} zorblat" for k in range(6)]
    texts += [" ".join([*words(k, 30), "write", "today"]) for k in range(90)] + ["zorblat alone"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    clean = [r["text"] for r in disclosure.sanitise_documents(docs).orderBy("doc_id").collect()]
    assert all("zorblat" not in t.lower() and "write to" in t for t in clean[:6]) and clean[6:] == texts[6:]


def test_quality_is_learned_from_the_votes(spark, nothing):
    good = [". ".join(" ".join(words(k * 9 + j, 9)).capitalize() for j in range(9)) + "." for k in range(150)]
    bad = [" ".join(w.upper() + "!!$$" for w in words(k, 60)) for k in range(40)] + [" ".join([words(k, 1)[0]] * 80) for k in range(40)]
    rows = [(k, t) for k, t in enumerate([*good, *bad])] + [(None, None)]
    got = {r["id"]: r["good"] for r in quality.classify_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    right = sum(got[k] == (k < len(good)) for k in range(len(good) + len(bad)))
    assert right >= 0.95 * (len(good) + len(bad))
    assert quality.classify_quality(nothing).count() == 0


def test_a_wrong_heuristic_is_found_out_by_the_votes():
    rng = np.random.default_rng(1)
    good = rng.random(4000) < 0.5  # a made-up corpus: four heuristics are right nine times in ten, the last one seldom
    right = rng.random((4000, 5)) < [0.9, 0.9, 0.9, 0.9, 0.1]
    patterns, counts = np.unique(np.where(right == good[:, None], 1, -1), axis=0, return_counts=True)
    accuracy = quality.fit_labellers(patterns, counts * 1000).accuracy
    assert (accuracy[:4] > 0.85).all() and (accuracy[4] < 0.2).all()


def test_words_that_fill_the_memory_are_forgotten():
    memory = word_cache.WordMemory(lambda words: [w.encode() for w in words], 1_000_000)
    for k in range(300):  # long texts without spaces count as words
        batch = {f"{k}-{j}" + "漢" * 2000 for j in range(10)}
        memory.learn(batch)
        assert all(memory[w] == w.encode() for w in batch)
    assert len(memory) + len(memory.older) < 300


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a.example/é\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (None, "u", "<p>é</p>"), (5, "u", "x" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    store, packages = archives.write_archives(table)
    got = {r["id"]: r for r in archives.read_records(store, archives.locate_records(store, packages)).collect()}
    assert len(got) == 6
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        "1": ("revisit", "2"), "2": ("response", None), "3": ("revisit", "4"), "4": ("response", None), None: ("revisit", "2"), "5": ("response", None)}
    assert got["1"]["payload_digest"] == got["2"]["payload_digest"] and got["1"]["payload_bytes"] == 9
    assert bytes(got["5"]["payload"]) == b"x" * 300_000
    none = archives.write_archives(table.limit(0))
    assert archives.read_records(none[0], archives.locate_records(*none)).count() == 0


def test_one_of_several_equal_rows_is_the_response(spark):
    pages = [(7, "b", "same"), (7, "a", "same"), (7, "a", "same"), (3, "u", "same"), (7, "a", "other")]
    table = spark.createDataFrame(pages, "page_id int, url string, html string").repartition(4)
    store, packages = archives.write_archives(table)
    places = archives.locate_records(store, packages)
    more = packages.union(packages).union(packages)
    assert archives.locate_records(store, more).rdd.getNumPartitions() == more.count() >= 3
    got = archives.read_records(store, places).select("id", "record_type", "refers_to", "payload_bytes").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("7", "response", None, 4), *[("7", "revisit", "7", 4)] * 2, ("3", "revisit", "7", 4), ("7", "response", None, 5)], key=str)


def test_payloads_are_measured_as_read(spark, tmp_path):
    page = {"id": 1, "url": "u", "payload": b"hello", "payload_bytes": 9, "payload_digest": "D", "refers_to": None}  # headers made wrong for the test
    with open(tmp_path / "package.wacz", "wb") as f:
        archives.write_package(f, iter([page]))
    packages = spark.createDataFrame([("package.wacz", 1)], "name string, records long")
    (got,) = archives.read_records(str(tmp_path), archives.locate_records(str(tmp_path), packages)).collect()
    assert (got["payload_bytes"], got["payload_digest"]) == (5, "VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N")


def test_directory_in_zip64_form(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    path = tmp_path / "package.zip"
    with open(path, "wb") as f:
        archives.write_package(f, iter([{"id": 1, "url": "u", "payload": b"hello", "payload_bytes": 5, "payload_digest": "D", "refers_to": None}]))
    with fs.LocalFileSystem().open_input_file(str(path)) as source:
        places = archives.members(source)
        for name, (at, size) in places.items():
            assert source.read_at(size, at) == zipfile.ZipFile(io.BytesIO(path.read_bytes())).read(name)
    assert set(places) == {archives.RECORDS, archives.INDEX}
