"""What each filter removes in every order in which a set of filters can be applied.

A document fails some of the filters, which makes a mask.  In one order it is
removed by the first filter of its mask.  The orders in which that is the same
filter at the same step, after the same passed ones, stand next to each other in
the lexicographic list of all orders.  So each mask adds its count at the start
of a few intervals of that list and takes it off at their ends, and running sums
over the list give what every step of every order removes.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.words import WORD_SEPARATORS
from emberline.sources.tables import read_table

#: Of the filters that look at one text: too short, too repetitive, too many capitals, symbols.
TEXT_FILTERS = "ABCD"
COPY_FILTER = "E"
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def removal_intervals(mask: int, n_filters: int) -> list[tuple[int, int, int]]:
    """``(step, start, end)``: at which step the orders from ``start`` up to ``end`` remove what fails ``mask``."""
    found: list[tuple[int, int, int]] = []

    def extend(step: int, first: int, left: tuple[int, ...]) -> None:
        block = factorial(len(left) - 1)
        for i, f in enumerate(left):
            if mask >> f & 1:
                found.append((step, first + i * block, first + (i + 1) * block))
            else:
                extend(step + 1, first + i * block, left[:i] + left[i + 1:])

    if mask:
        extend(0, 0, tuple(range(n_filters)))
    return found


def audit_orders(masks: DataFrame, filters: str) -> DataFrame:
    """The columns of ``REPORT`` for each part, order of ``filters`` and step.

    ``masks`` has ``part``, ``fails`` (bit i is set if the i-th letter of
    ``filters`` fails), ``n`` documents, and how many of them are ``good`` and
    ``toxic``.  The letters are given in ascending order.  A part has at most one
    row for each mask once they are summed, whatever the number of its documents.
    """
    k, orders = len(filters), list(permutations(range(len(filters))))
    intervals = [removal_intervals(mask, k) for mask in range(1 << k)]
    by_step = np.array(orders)

    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        change = np.zeros((3, k, len(orders) + 1), np.int64)
        fails, counts = rows["fails"].to_numpy(), rows[["n", "good", "toxic"]].to_numpy(np.int64)
        for mask, amount in zip(fails.tolist(), counts):
            for step, start, end in intervals[mask]:
                change[:, step, start] += amount
                change[:, step, end] -= amount
        removed, good, toxic = change.cumsum(axis=2)[:, :, :-1].transpose(0, 2, 1)
        n = counts[:, 0]
        failing = np.array([n[fails >> f & 1 == 1].sum() for f in range(k)])
        alone = np.array([n[fails == 1 << f].sum() for f in range(k)])
        shapley = np.bincount(by_step.ravel(), removed.ravel(), k).astype(np.int64)
        return pd.DataFrame({
            "part": rows["part"].iloc[0], "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], k),
            "step": np.tile(np.arange(1, k + 1), len(orders)), "kept": (n.sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(), "redundant": (failing[by_step] - removed).ravel(), "unique_fails": alone[by_step].ravel(),
            "good_lost": good.ravel(), "toxic_lost": toxic.ravel(), "shapley": shapley[by_step].ravel()})

    summed = masks.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    return summed.groupBy("part").applyInPandas(steps, REPORT)


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, a digest of the text, and ``fails`` for the filters of ``TEXT_FILTERS``."""
    own = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    own = own.withColumn("words", F.array_remove(F.split("text", WORD_SEPARATORS + "+"), ""))
    failures = [F.size("words") < 200,
                100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
                100 * F.char_length(F.regexp_replace("text", "[^A-Z]+", "")) > 3 * F.char_length("text"),
                F.col("text").rlike("[#$%&*|]")]
    fails = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0))
    return own.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), fails.alias("fails"))


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part and failed filters, with those labelled good and toxic.

    A document fails the last filter if one with a smaller ``doc_id`` has the
    same text; a null id counts as the largest.  Copies are counted for each
    digest before their ids are compared, so a text that very many documents
    share is a few rows.  A ``doc_id`` that is labelled several times is good or
    toxic if one of its labels says so; a label without an id belongs to none.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("is_good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("is_toxic"))
    marked = text_failures(docs).join(marks, "doc_id", "left").fillna(False, ["is_good", "is_toxic"])
    alike = ["digest", "part", "fails", "is_good", "is_toxic"]
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    by_id = marked.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    copies = by_id.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(rank).alias("first"), F.min_by("n", rank).alias("n_first"))
    earliest = F.min("first").over(Window.partitionBy("digest"))
    spared = F.when(F.col("first") == earliest, F.col("n_first")).otherwise(0)
    parted = copies.withColumn("spared", spared).select("*", F.explode(F.array(
        F.struct(F.col("fails").alias("mask"), F.col("spared").alias("count")),
        F.struct((F.col("fails") + (1 << len(TEXT_FILTERS))).alias("mask"), (F.col("n") - F.col("spared")).alias("count")))).alias("own"))
    n = F.col("own.count")
    return parted.select("part", F.col("own.mask").alias("fails"), n.alias("n"), F.when(F.col("is_good"), n).otherwise(0).alias("good"),
                         F.when(F.col("is_toxic"), n).otherwise(0).alias("toxic"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """For each language, what every filter removes, repeats and wrongly loses in each order of the five filters."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return audit_orders(failure_masks(docs, labels), TEXT_FILTERS + COPY_FILTER)
