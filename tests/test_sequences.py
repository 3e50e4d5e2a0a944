"""Sequences with steps given by the caller, against a plain search over every row."""

import random

import pytest
from pyspark.sql import functions as F

from emberline.operators.sequences import Step, match_sequence

PATTERNS = {
    "relaxed": [("a", False, None), ("b", False, None), ("c", False, None)],
    "direct": [("a", False, None), ("b", True, None), ("c", False, None)],
    "direct end": [("a", False, None), ("b", False, None), ("c", True, None)],
    "repeated": [("a", False, None), ("b", False, "x"), ("c", False, None)],
    "repeated, closing row goes on": [("a", False, "b"), ("b", True, None), ("c", False, None)],
    "repeated end": [("a", False, None), ("b", True, "c")],
    "single": [("a", False, None)],
}


def completions(events, at, steps):
    """Every way to take ``steps`` with the first one at ``at``: (end, [(row, rows taken)])."""
    kind, _, until = steps[0]
    if events[at][1] != kind:
        return
    if until is None:
        taken, end, onward = 1, at, range(at + 1, len(events))
    else:
        end = next((i for i in range(at + 1, len(events)) if events[i][1] == until), None)
        if end is None:
            return
        taken, onward = sum(e[1] == kind for e in events[at:end]), range(end, len(events))
    if len(steps) == 1:
        yield end, [(at, taken)]
        return
    for following in onward[:1] if steps[1][1] else onward:
        for last, path in completions(events, following, steps[1:]):
            yield last, [(at, taken), *path]


@pytest.mark.parametrize("name", sorted(PATTERNS))
def test_matches_plain_search(spark, name):
    draw = random.Random(name)
    pattern, within = PATTERNS[name], 7
    rows = [(key, draw.randrange(-20, 60), draw.choice("aabbccx"), i) for key in ("p", "q", None) for i in range(45)]
    columns = [Step(f"s{i}", F.col("kind") == kind, directly, None if until is None else F.col("kind") == until)
               for i, (kind, directly, until) in enumerate(pattern)]
    df = spark.createDataFrame([*rows, ("p", None, "a", 99), ("p", 3, None, 100)], "who string, ts bigint, kind string, id bigint")
    got = match_sequence(df, ["who"], "ts", columns, within, ["id"], [F.col("id")]).collect()
    want = []
    for key in ("p", "q", None):
        events = sorted((ts, i, kind) for k, ts, kind, i in [*rows, ("p", 3, None, 100)] if k == key)
        events = [(ts, kind, i) for ts, i, kind in events]
        for at, (ts, kind, i) in enumerate(events):
            if kind == pattern[0][0]:
                end, path = min(completions(events, at, pattern), default=(None, None))
                if end is None or events[end][0] > ts + within:
                    want.append((key, (i, None), *[None] * len(pattern)))
                else:
                    want.append((key, *[(events[r][2], n) for r, n in path], events[end][0]))
    assert any(w[-1] is not None for w in want)
    assert sorted(map(repr, want)) == sorted(repr(tuple(tuple(v) if isinstance(v, tuple) else v for v in r)) for r in got)


def test_one_shuffle_for_any_number_of_steps(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("who"), "id", F.col("id").alias("ts"), F.lit("a").alias("kind"))
    a = F.col("kind") == "a"
    steps = [Step("one", a), Step("two", a, directly=True), Step("three", a, until=F.col("kind") == "x")]
    plan = match_sequence(df, ["who"], "ts", steps, 10, ["id"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1 and "Python" not in text


def test_limit_must_be_positive(spark):
    with pytest.raises(ValueError):
        match_sequence(spark.range(1), [], "id", [Step("a", F.lit(True))], 0, ["id"])
