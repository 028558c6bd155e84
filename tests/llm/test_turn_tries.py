"""The tree of conversation beginnings against a dictionary of all prefixes.  All chat turns here are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from keyledger.llm import turn_tries

CHATS = "id long, turns array<struct<role:string,text:string>>"


def expected_nodes(chats: list[tuple]) -> list[tuple]:
    paths = [(id, tuple((t[0] or "", t[1] or "") for t in turns)) for id, turns in chats if id is not None]
    members: dict[tuple, list[int]] = {}
    for id, path in paths:
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(id)
    children = {p: [c for c in members if c and c[:-1] == p] for p in members}
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(str(i) for i in sorted(i for i, q in paths if q == p)).encode()).hexdigest())
                  for p, m in members.items())


def made_up_chats() -> list[tuple]:
    own = random.Random(4)
    turns = [("user", "hello"), ("bot", "hello"), ("user", "ça va? 😀"), ("bot", "x" * 4000), (None, None), ("", ""), ("user", None)]
    chats = [(i, [own.choice(turns[:own.randint(1, 7)]) for _ in range(own.randint(0, 6))]) for i in range(400)]
    chats += [(1000 + i, turns[:3]) for i in range(700)]  # many copies of one conversation
    return chats + [(2000, turns * 60), (2001, turns * 60 + turns[:1]), (5, []), (5, turns[:1]), (None, turns), (-3, turns[:2])]


@pytest.mark.parametrize("shard_bytes", [turn_tries.SHARD_BYTES, 600])
def test_nodes_equal_a_dictionary_of_all_prefixes(spark, shard_bytes):
    chats = made_up_chats()
    found = turn_tries.prefix_nodes(spark.createDataFrame(chats, CHATS), shard_bytes).collect()
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in found) == expected_nodes(chats)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "bot", "b", 0), (1, 0, "user", "a", 0), (1, None, None, None, 0), (1, 2, "bot", "a", 0), (2, 0, "user", "", 0)]
    turns = spark.createDataFrame(rows, "id long, turn long, role string, text string, turns int")
    found = {r["id"]: [tuple(t) for t in r["turns"]] for r in turn_tries.conversations(turns).collect()}
    assert found == {1: [("", ""), ("user", "a"), ("bot", "a"), ("bot", "b")], 2: [("user", "")]}


def test_no_conversations(spark):
    assert turn_tries.prefix_nodes(spark.createDataFrame([], CHATS)).collect() == []
