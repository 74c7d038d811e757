"""A tree of shared openings over conversations, built without walking it.

Identical conversations collapse into one weighted sequence with a list of the conversations
that end there. Every prefix of a sequence has a hash, and sequences with an equal prefix hash
share a node, so one weighted aggregate per node counts its conversations. Sequences that are a
proper prefix of another drop out by an anti-join; the rest are the leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import work_dir

NODE = ["depth", "key_a", "key_b"]
#: Turns of one conversation that are handled together, so that a very long one is spread over tasks.
BLOCK = 512
#: Ids of ending conversations in one row are from a range of this length.
ID_RANGE = 1000


def _running(rows: DataFrame, key: str, block: Column, order: list, totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Adds running totals in ``order``, each row included: name -> ("sum" or "bit_xor", value)."""
    rows = rows.withColumn("block", block)
    within = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    how = {name: getattr(F, kind) for name, (kind, _) in totals.items()}
    sums = rows.groupBy(key, "block").agg(*[how[n](value).alias(n) for n, (_, value) in totals.items()])
    carries = sums.select(key, "block", *[F.coalesce(how[n](n).over(earlier), F.lit(0)).alias(f"_{n}") for n in totals])
    rows = rows.withColumns({n: how[n](value).over(within) for n, (_, value) in totals.items()}).join(carries, [key, "block"])
    both = {n: F.col(n) + F.col(f"_{n}") if kind == "sum" else F.col(n).bitwiseXOR(F.col(f"_{n}")) for n, (kind, _) in totals.items()}
    return rows.withColumns(both).drop("block", *[f"_{n}" for n in totals])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of ``turns`` (conv_id, turn, role, text), with places from 1.

    Turns are in the order of turn, role and text, a null turn first; null roles and texts become empty.
    Rows without a conv_id belong to no conversation and are left out. Other columns are ignored.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62)))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    return _running(rows, "conv_id", block, order, {"place": ("sum", F.lit(1).cast("long"))}).drop("turn")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree over ``turns`` (conv_id, turn, role, text), and the conversations that end at them.

    A node is a distinct sequence of first turns, compared by role and text; the root has none.
    Nodes have ``conv_id`` (the smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves and saved_chars: what the subtree's texts would take again if each member stored its
    own. Ends have up to a thousand ``conv_ids`` in a row, and rise with ``part`` for each node.
    Both name a node by depth, key_a and key_b.

    ``conversations`` (conv_id) may list conversations without turns, which end at the root. Turns
    are read as in ``ordered_turns``; a repeated row is a turn of its own. No turns and no
    conversations give no nodes.
    """
    work_dir(turns.sparkSession)
    said = F.struct("place", "role", "text")
    placed = ordered_turns(turns).select(
        "conv_id", "place", F.length("text").alias("chars"), F.xxhash64(said).alias("a"), F.xxhash64(F.lit(1), said).alias("b")
    )
    placed = placed.checkpoint()
    whole = placed.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("a").alias("key_a"), F.bit_xor("b").alias("key_b"))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select("conv_id").distinct()
        whole = whole.join(listed, "conv_id", "full").na.fill(0, NODE)
    whole = whole.checkpoint()

    sequences = whole.groupBy(*NODE).agg(F.min("conv_id").alias("sequence"), F.count("*").alias("weight"))
    chains = placed.join(sequences.select(F.col("sequence").alias("conv_id")), "conv_id").withColumnRenamed("conv_id", "sequence")
    xors = {"key_a": ("bit_xor", F.col("a")), "key_b": ("bit_xor", F.col("b"))}
    chains = _running(chains, "sequence", F.floor(F.col("place") / BLOCK), ["place"], xors)
    roots = sequences.select("sequence", *[F.lit(0).cast("long").alias(c) for c in ("place", "chars", "a", "b", "key_a", "key_b")])
    prefixes = chains.unionByName(roots).withColumnRenamed("place", "depth").checkpoint()

    lengths = sequences.select("sequence", "weight", F.col("depth").alias("full"))
    inner = prefixes.join(lengths, "sequence").where("depth < full").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("sequence", F.lit(1).alias("leaf"))
    weights = lengths.join(leaves, "sequence", "left").select("sequence", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf"))
    nodes = prefixes.join(weights, "sequence").groupBy(*NODE).agg(
        F.min("sequence").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"),
        F.max("chars").alias("chars"),
        F.max("a").alias("a"),
        F.max("b").alias("b"),
    )
    nodes = nodes.checkpoint()

    # Each node counts once in a subtree: on the smallest sequence through it. Sums from the end of
    # every sequence back to a node, over all sequences through that node, then cover its subtree.
    own = nodes.select(F.col("conv_id").alias("sequence"), "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("own"))
    saved = prefixes.join(own, ["sequence", "depth"], "left").withColumn("own", F.coalesce("own", F.lit(0)))
    back = _running(saved, "sequence", F.floor(-F.col("depth") / BLOCK), [F.desc("depth")], {"saved": ("sum", F.col("own"))})
    saved = back.groupBy(*NODE).agg(F.sum("saved").alias("saved_chars"))

    up = [(F.col("depth") - 1).alias("depth"), F.col("key_a").bitwiseXOR(F.col("a")).alias("key_a"), F.col("key_b").bitwiseXOR(F.col("b")).alias("key_b")]
    children = nodes.where("depth > 0").select(*up).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*[F.col(c).alias(f"up_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"))
    result = nodes.join(saved, NODE).join(children, NODE, "left").withColumns({f"up_{c}": x for c, x in zip(NODE, up, strict=True)})
    result = result.join(parents, [f"up_{c}" for c in NODE], "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_chars"
    )
    part = F.floor(F.col("conv_id") / ID_RANGE).alias("part")
    return result, whole.groupBy(*NODE, part).agg(F.array_sort(F.collect_list("conv_id")).alias("conv_ids"))


def end_digests(ends: DataFrame) -> DataFrame:
    """(depth, key_a, key_b, ends_sha256): a digest of each node's rising conv_ids, joined by commas.

    The ids of a node stream through one hash in order; no list of all of them is built.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = hashed = None
        for frame in frames:
            done = []
            for *key, ids in frame.itertuples(index=False):
                if key == node:
                    hashed.update(b",")
                else:
                    if node:
                        done.append((*node, hashed.hexdigest()))
                    node, hashed = key, hashlib.sha256()
                hashed.update(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, hashed.hexdigest())], columns=[*NODE, "ends_sha256"])

    rows = ends.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, F.array_join(F.col("conv_ids").cast("array<string>"), ","))
    return rows.mapInPandas(digest, "depth long, key_a long, key_b long, ends_sha256 string")


def node_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_nodes``, with a digest of the conversations that end at each."""
    nodes, ends = prefix_nodes(turns, conversations)
    rows = nodes.join(end_digests(ends), NODE, "left")
    return rows.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
