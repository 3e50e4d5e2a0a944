"""The tree of conversation openings, and what sharing them would save.

Every distinct sequence of first turns is a node.  Conversations are cut into
shards of neighbouring ids.  A shard keeps one bitmap of its conversations for
each turn at each position.  Going down from the root, a node's conversations are
intersected with the bitmaps of the next position, which gives its children, how
many conversations each has, and which end there.

A node is named by a digest of its turns, so the nodes of all shards meet by name.
A second pass over each shard then sums up what lies below its nodes, where every
node counts in one of the shards that have it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.components import stored
from emberline.llm.words import WORD_SEPARATORS

ROOT = bytes(16)
PARTS = ("shard long, place int, below int, depth long, node binary, parent binary, conv_id long, "
         "n_convs long, words long, ends array<long>")


def shard_nodes(conv_ids: list[int], turns: list[list[bytes]], words: list[list[int]]) -> list[tuple]:
    """The nodes of one shard, each before what lies below it.

    A node is ``(below, depth, node, parent, conv_id, n_convs, words, ends)``;
    ``below`` is the place after its last descendant.  ``conv_ids`` ascend.
    """
    at: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, own in enumerate(turns):
        bit = 1 << i
        ended[len(own)] = ended.get(len(own), 0) | bit
        for position, turn in enumerate(own):
            at[position, turn] = at.get((position, turn), 0) | bit
    out: list[list] = []
    open_nodes: list[int] = []
    waiting = [((1 << len(turns)) - 1, 0, ROOT, b"", 0)]
    while waiting:
        members, depth, node, parent, n_words = waiting.pop()
        while len(open_nodes) > depth:
            out[open_nodes.pop()][0] = len(out)
        open_nodes.append(len(out))
        ends, end_ids = members & ended.get(depth, 0), []
        rest = members ^ ends
        while ends:
            low = ends & -ends
            end_ids.append(conv_ids[low.bit_length() - 1])
            ends ^= low
        first = (members & -members).bit_length() - 1
        out.append([0, depth, node, parent, conv_ids[first], members.bit_count(), n_words, end_ids])
        while rest:
            i = (rest & -rest).bit_length() - 1
            turn = turns[i][depth]
            child = rest & at[depth, turn]
            rest ^= child
            waiting.append((child, depth + 1, hashlib.blake2b(node + turn, digest_size=16).digest(), node, words[i][depth]))
    for i in open_nodes:
        out[i][0] = len(out)
    return [tuple(row) for row in out]


def _shards(most_convs: int, most_turns: int):
    """Sorted turns to nodes; a shard ends with the conversation that fills it."""
    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []
        turns: list[list[bytes]] = []
        words: list[list[int]] = []
        part, number, held = 0, 0, 0

        def flush() -> pd.DataFrame:
            rows = [((part << 32) + number, i, *row) for i, row in enumerate(shard_nodes(ids, turns, words))]
            return pd.DataFrame(rows, columns=[c.split()[0] for c in PARTS.split(", ")])

        for batch in batches:
            for part, conv_id, turn, n in zip(*(batch[c].tolist() for c in ("part", "conv_id", "turn", "words"))):
                if not ids or ids[-1] != conv_id:
                    if len(ids) >= most_convs or held >= most_turns:
                        yield flush()
                        ids, turns, words, held, number = [], [], [], 0, number + 1
                    ids.append(conv_id)
                    turns.append([])
                    words.append([])
                if turn is not None:
                    turns[-1].append(turn)
                    words[-1].append(int(n))
                    held += 1
        if ids:
            yield flush()
    return shards


def _sums_below(rows: pd.DataFrame) -> pd.DataFrame:
    """For each node of a shard, the leaves and savings below it that count in this shard."""
    rows = rows.sort_values("place", ignore_index=True)
    own = rows["shard"] == rows["home"]
    below = rows["below"].to_numpy()
    out = {"node": rows["node"]}
    for name, value in (("n_leaves", own & (rows["n_children"] == 0)), ("saved_tokens", own * (rows["all_convs"] - 1) * rows["words"])):
        total = np.r_[0, np.cumsum(value.to_numpy(np.int64))]
        out[name] = total[below] - total[:-1]
    first = dict(zip(rows["node"], rows["first_conv"]))
    out["parent_conv_id"] = pd.array([first.get(p) for p in rows["parent"]], "Int64")
    return pd.DataFrame(out)


def conversation_trie(turns: DataFrame, most_convs: int = 4096, most_turns: int = 200_000) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and lists of the conversations that end at them.

    ``turns`` has ``conv_id``, ``position`` (any numbers that ascend), ``role`` and
    ``text``.  A null role or text is empty.  A row without ``position`` is no
    turn; it stands for its conversation, which may have no turns at all.  Turns
    with equal positions come in the order of their digests.  Rows without ``conv_id``
    belong to no conversation and are left out.  No conversations give no nodes.

    Nodes: ``node`` (its name), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree) and ``saved_tokens`` (words
    of the subtree's last turns, counted once less than conversations have them).

    Ends: ``node``, ``shard``, ``conv_ids``.  In the order of shards, a node's lists
    ascend.  A list is as long as a shard has conversations at most.

    A shard holds up to ``most_convs`` conversations and about ``most_turns``
    turns, each as a digest and a word count.  A longer conversation is a shard of
    its own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.where("conv_id is not null").select(
        "conv_id", "position", F.when(F.col("position").isNotNull(), F.substring(F.unhex(F.sha2(F.concat(
            F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)).alias("turn"),
        F.when(F.col("position").isNotNull(), F.regexp_count(text, F.lit(f"[^{WORD_SEPARATORS[1:]}+"))).alias("words"))
    ordered = told.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "position", "turn")
    parts = stored(ordered.select(F.spark_partition_id().alias("part"), "conv_id", "turn", "words")
                   .mapInPandas(_shards(most_convs, most_turns), PARTS), "trie-parts")

    nodes = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("first_conv"),
        F.sum("n_convs").alias("all_convs"), F.min("shard").alias("home"))
    nodes = stored(nodes, "trie-nodes")
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    known = nodes.drop("parent").join(children, "node", "left").fillna(0, ["n_children"])
    below = (parts.select("shard", "place", "below", "node", "parent", "words").join(known, "node").groupBy("shard")
             .applyInPandas(_sums_below, "node binary, n_leaves long, saved_tokens long, parent_conv_id long"))
    sums = below.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
                                     F.first("parent_conv_id").alias("parent_conv_id"))
    found = known.join(sums, "node").select(
        "node", F.col("first_conv").alias("conv_id"), "depth", "parent_conv_id", F.col("all_convs").alias("n_convs"),
        "n_children", "n_leaves", "saved_tokens")
    return found, parts.where(F.size("ends") > 0).select("node", "shard", F.col("ends").alias("conv_ids"))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of its conversations' ids joined by commas.

    Lists of one node are taken in one after another and never joined in memory.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"], batch["conv_ids"]):
                if own != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids)).encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "shard").mapInPandas(digests, "node binary, ends_sha256 string")
