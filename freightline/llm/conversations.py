"""The prefix trie of a set of conversations: what they share from their first turn on.

Training on many continuations of one conversation, or serving them, can compute each
shared beginning once.  The trie says which beginnings are shared, by how many
conversations, and what each subtree saves.

It is built as a van Emde Boas layout is: conversations are cut at half the depth, the
prefixes above the cut get names, and the trie above and the forests below, each rooted
at such a name, are halved again, all of them at once.  After log2(depth) rounds every
turn has the name of its prefix.  On the way back, each cut grafts the totals of the
trees below it onto all their ancestors above it.  No step gathers a conversation or a
node's members in one task, so very long conversations and very common first turns
spread like all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.sources.sinks import keep

#: Conversation ids written as one piece of text when a node's ids are hashed.
_IDS = 1000
_NODE = ["depth", "a", "b"]


def number_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Turns as conv_id, position (1, 2 ... by turn, NULL first), role and text.

    A NULL role or text becomes empty; turns with one number are ordered by role and text.
    Rows without a conversation id belong to no conversation and are left out.
    Rows are sorted by range, so one conversation may span tasks; only conversations
    that do, at most one per task, need an offset from the tasks before.
    """
    order = ["turn", "role", "text"]
    ranged = keep(turns.filter(F.col(id_col).isNotNull())
                  .select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                          *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
                  .repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "turns")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
               .withColumn("offset", F.sum("n").over(before)).filter("offset > 0").drop("n"))
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    return (ranged.withColumn("place", place).join(F.broadcast(offsets), ["conv_id", "part"], "left")
            .select("conv_id", (F.col("place") + F.coalesce("offset", F.lit(0))).alias("position"), "role", "text"))


def _xor(left: str, right: str) -> Column:
    return F.col(left).bitwiseXOR(F.col(right)).alias(left)


def _name_prefixes(turns: DataFrame, lengths: DataFrame, deepest: int) -> DataFrame:
    """(conv, length, depth, a, b): the name of the first ``depth`` turns, for each depth below the length.

    A name combines the hashes of its turns and their places by exclusive or, so the
    hashes of a block of turns combine in any order.
    """
    blocks = [turns.select("conv", (F.col("position") - 1).alias("block"), "x", "y")]
    while 1 << len(blocks) < deepest:
        blocks.append(keep(blocks[-1].groupBy("conv", F.shiftright("block", 1).alias("block"))
                           .agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")), "blocks"))
    zero = F.lit(0).cast("long")
    cuts = lengths.filter("length > 0").select("conv", "length", zero.alias("depth"), zero.alias("a"), zero.alias("b"))
    for level in reversed(range(len(blocks))):
        half = 1 << level
        upper = blocks[level].select("conv", (F.col("block") * half).alias("depth"), "x", "y")
        lower = (cuts.filter(F.col("length") > F.col("depth") + half).join(upper, ["conv", "depth"])
                 .select("conv", "length", (F.col("depth") + half).alias("depth"), _xor("a", "x"), _xor("b", "y")))
        cuts = keep(cuts.unionByName(lower), "cuts")
    return cuts


def _graft(nodes: DataFrame, members: DataFrame, deepest: int) -> list[DataFrame]:
    """What each node's subtree adds to its own leaves and savings, in several tables."""
    grafts, half = [nodes], 1
    sums = [F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    first = [F.min(c).alias(c) for c in ("conv", "parent_a", "parent_b")]
    while half < deepest:
        below = (reduce(lambda p, q: p.unionByName(q, allowMissingColumns=True), grafts)
                 .filter((F.col("depth") > 0) & ((F.col("depth") - 1) % (2 * half) == half)))
        cut = (below.groupBy(*_NODE).agg(*sums, *first)
               .groupBy("depth", "parent_a", "parent_b").agg(*sums, F.min("conv").alias("conv")))
        above = cut.select("conv", F.explode(F.sequence(F.col("depth") - half, F.col("depth") - 1)).alias("depth"),
                           "n_leaves", "saved_tokens")
        grafts.append(keep(above.join(members.select("conv", *_NODE), ["conv", "depth"])
                           .groupBy(*_NODE).agg(*sums), "grafts"))
        half *= 2
    return grafts[1:]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from its pieces of text, which come in order and may span batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*_NODE, "ids"])):
            if key != node:
                if digest:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                      names=[*_NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, position (1, 2 ... without gaps), role and text, as
    :func:`number_turns` gives them; ``conversations`` has the conv_id of every
    conversation, those without turns included.  Ids are whole numbers; rows with a
    NULL id are left out, and repeated ids are one conversation.

    Returns for each node: conv_id (its smallest member), depth, parent_conv_id (NULL
    at the root), n_convs, n_children, n_leaves, saved_tokens (characters of last turns
    that later members repeat, over the whole subtree) and ends_sha256 (a digest of the
    ids, in order, of the conversations that end there).  Without conversations there
    are no nodes.
    """
    key = ("position", "role", "text")
    steps = keep(turns.select(F.col("conv_id").cast("long").alias("conv"), F.col("position").cast("long"),
                              F.xxhash64(F.lit(1), *key).alias("x"), F.xxhash64(F.lit(2), *key).alias("y"),
                              F.length("text").cast("long").alias("chars")), "steps")
    lengths = keep(conversations.select(F.col("conv_id").cast("long").alias("conv")).filter("conv is not null").distinct()
                   .join(steps.groupBy("conv").agg(F.max("position").alias("length")), "conv", "left")
                   .fillna(0, ["length"]), "lengths")
    deepest = lengths.agg(F.max("length")).first()[0] or 0
    cuts = _name_prefixes(steps, lengths, deepest)
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    members = keep(
        cuts.withColumn("position", F.col("depth") + 1).join(steps, ["conv", "position"])
        .select("conv", F.col("position").alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                _xor("a", "x"), _xor("b", "y"), "chars", (F.col("position") == F.col("length")).alias("ends"))
        .unionByName(lengths.select("conv", zero.alias("depth"), none.alias("parent_a"), none.alias("parent_b"),
                                    zero.alias("a"), zero.alias("b"), zero.alias("chars"),
                                    (F.col("length") == 0).alias("ends"))), "members")
    nodes = keep(members.groupBy(*_NODE).agg(
        F.min("conv").alias("conv"), F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"),
        F.count("*").alias("n_convs"), F.every("ends").cast("long").alias("n_leaves"),
        ((F.count("*") - 1) * F.max("chars")).alias("saved_tokens")), "nodes")

    grafts = _graft(nodes.drop("n_convs"), members, deepest)
    add = lambda p, q: p.unionByName(q, allowMissingColumns=True)
    top = reduce(add, [nodes, *grafts]).filter("depth = 1").agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("n_leaves", "saved_tokens")])
    children = (nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"),
                                                  F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children")))
    totals = reduce(add, [nodes, *grafts, children,
                          top.select(*[zero.alias(c) for c in _NODE], "n_leaves", "saved_tokens")]).groupBy(*_NODE).agg(
        *[F.min(c).alias(c) for c in ("conv", "parent_a", "parent_b")],
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"),
                           F.col("b").alias("parent_b"), F.col("conv").alias("parent_conv_id"))
    ends = (members.filter("ends").groupBy(*_NODE, F.floor(F.col("conv") / _IDS).alias("piece"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
            .repartition(*_NODE).sortWithinPartitions(*_NODE, "piece").drop("piece")
            .mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string"))
    return (totals.filter("conv is not null").join(parents, ["depth", "parent_a", "parent_b"], "left").join(ends, _NODE, "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
