"""The prefix trie against a dictionary of all prefixes."""

from __future__ import annotations

import random
from collections import defaultdict

from freightline.llm.conversations import number_turns, prefix_trie
from tests.llm import brute

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def check(turns, ids):
    want = defaultdict(list, {i: [] for i in ids})
    for c, *turn in sorted(((r.conv_id, r.turn is not None, r.turn or 0, r.role or "", r.text or "")
                            for r in turns.collect() if r.conv_id is not None)):
        want[c].append(tuple(turn[2:]))
    known = turns.sparkSession.createDataFrame([(i,) for i in want] * 2 + [(None,)], "conv_id long")
    got = prefix_trie(number_turns(turns), known).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute.trie(want), key=str)


def test_branching_conversations(spark):
    """Made-up turns: common beginnings, copies, a very long conversation, odd and repeated rows."""
    r, rows = random.Random(4), []
    for c in range(0, 3000, 2):
        rows += [(c, t, "user" if t % 2 else "bot", r.choice(("yes", "no", "né"))) for t in range(r.randint(1, 6))]
    rows += [(5001, t, "user", f"{t % 3}") for t in range(700)]
    rows += [(5003, t, "user", f"{t % 3 if t < 650 else 9}") for t in range(700)]
    rows += [(7, None, None, None), (7, 1, "user", None), (7, 1, "user", None), (9, 2, "us", "er"), (11, 2, "u", "ser"),
             (None, 1, "user", "lost")]
    check(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4), [1, 13])


def test_all_conversations(spark, data_root):
    check(spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet").withColumnRenamed("n", "position"), [])


def test_without_turns_or_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    check(none, [])
    check(none, [4, 2])
