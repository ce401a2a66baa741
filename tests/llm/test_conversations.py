"""The trie of conversation beginnings against brute force. All chat turns are made up for the tests."""

import collections
import hashlib

import pytest

from fieldscore.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key int, size int"


def chats() -> list[tuple]:
    rows = [(c, t, "user" if t % 2 else None, f"turn {t} of {c % (t + 1)}" if (c + t) % 5 else None) for c in range(60) for t in range(1, 2 + c % 7)]
    rows += [(100 + c, t, "user", "x" * t) for c in range(30) for t in range(12)]  # one very common conversation
    rows += [(200, t, "user", f"word {t}") for t in range(300)] + [(201, None, "user", "né 😀"), (201, 1, "a", "b"), (None, 1, "a", "b")]
    return [(*r, "d", 1, 2) for r in [*rows, rows[3]]]


def expected(rows: list[tuple], turnless: list[int]) -> list[tuple]:
    chats = {c: [] for c in turnless}
    for c, t, role, text, *_ in rows:
        if c is not None:
            chats.setdefault(c, []).append((-1 if t is None else t, role or "", text or ""))
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in chats.items():
        path = tuple(x[1:] for x in sorted(turns))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children, leaves, saved = (collections.Counter() for _ in range(3))
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        saved[path] += (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        if path:
            for total, own in ((children, 1), (leaves, leaves[path]), (saved, saved[path])):
                total[path[:-1]] += own
    return sorted(
        (
            min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
            hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest(),
        )
        for p, m in list(members.items())
    )


@pytest.mark.parametrize("shards", [3, 1000])
def test_trie_matches_brute_force(spark, shards, monkeypatch):
    turns, listed = spark.createDataFrame(chats(), SCHEMA).repartition(4), spark.createDataFrame([(7,), (500,), (501,)], "conv_id long")
    got = prefix_trie.prefix_trie(turns, listed, shards=shards).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, got)) == expected(chats(), [500, 501])


def test_empty_table_has_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_keeps_its_order_when_it_spills(tmp_path):
    queue = prefix_trie.SpillingQueue(str(tmp_path), most=10)
    messages = [(k * 7919 % 50, 0, 0, k, -k) for k in range(500)]
    for m in messages:
        queue.push(m)
    taken = [m for k in range(50) for m in queue.take((k, 0, 0))]
    assert sorted(taken) == sorted(messages) and [m[0] for m in taken] == sorted(m[0] for m in messages)
    assert not list(tmp_path.iterdir())  # its files are gone
