"""The prefix trie of small made-up conversations against a plain dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from shiftbook.llm import prefix_trie as trie

DDL = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def plain_trie(rows, ids=()) -> set[tuple]:
    turns = defaultdict(list, {i: [] for i in ids if i is not None})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(turns):
        sequence = tuple(t[2:] for t in sorted(turns[c]))
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append((c, len(sequence)))
    found = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        ends = ",".join(str(c) for c, size in inside if size == len(node))
        found.add(
            (
                inside[0][0], len(node), members[node[:-1]][0][0] if node else None, len(inside),
                sum(len(n) == len(node) + 1 for n in below), len(leaves),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return found


def check(spark, rows, ids=(), **options):
    turns = spark.createDataFrame(rows, DDL)
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id BIGINT")
    found = [tuple(r) for r in trie.prefix_trie(turns, listed, **options).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(rows, ids)


def made_up_turns(seed: int, conversations: int = 60) -> list[tuple]:
    dice = random.Random(seed)
    rows = []
    for c in range(conversations):
        for turn in range(dice.randrange(7)):
            text = dice.choice(["hello", "héllo", "yes", "", None]) if turn < 4 else f"{c} {turn}"
            rows.append((c * 10_007 % 9973, turn, dice.choice(["user", None]) if turn == 1 else "user", text))
    dice.shuffle(rows)
    return rows


def test_equals_a_plain_trie(spark):
    check(spark, made_up_turns(1), ids=[5, 10_000, None])


def test_a_small_sketch_changes_nothing(spark):
    check(spark, made_up_turns(2, 400), most_cells=1)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [
        (1, None, "user", "b"), (1, None, "user", "a"), (1, 0, None, None), (1, 0, None, None),
        (2, 5, "user", "a"), (2, 7, "user", "b"), (None, 0, "user", "a"), (-3, 1, "user", "a"),
    ]
    check(spark, rows)
    check(spark, rows[:1])
    check(spark, [], ids=[4])


def test_no_conversations_give_no_nodes(spark):
    assert trie.prefix_trie(spark.createDataFrame([], DDL)).count() == 0


def test_long_conversations_and_texts(spark, monkeypatch):
    monkeypatch.setattr(trie, "TURNS_A_BLOCK", 7)
    monkeypatch.setattr(trie, "IDS_A_TEXT", 3)
    long = [(c, turn * 3, "user", f"turn {min(turn, 30 + c)}" * 50) for c in range(3) for turn in range(40)]
    copies = [(c, turn, "user", "again") for c in range(10, 40) for turn in range(2)]
    check(spark, long + copies)


def test_other_columns_do_not_clash(spark):
    turns = spark.sql(
        "SELECT 1L AS conv_id, 0L AS turn, 'user' AS role, 'a' AS text, 2 AS high, 3 AS depth, 4 AS block, 5 AS row"
    )
    assert {r["depth"] for r in trie.prefix_trie(turns).collect()} == {0, 1}
