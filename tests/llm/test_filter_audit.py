import re
from itertools import permutations

import pytest

from emberline.llm.filter_audit import COPY_FILTER, TEXT_FILTERS, audit_orders, failure_masks, filter_interactions, removal_intervals

FILTERS = TEXT_FILTERS + COPY_FILTER


def plain_audit(rows, labels):
    """Apply the filters one after another in every order, as the words of each filter say."""
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    ids = {}
    for i, text, _ in rows:
        ids.setdefault(text or "", []).append(i)
    failed = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": any(o is not None and (i is None or o < i) for o in ids[text])}
        failed.append({f for f, yes in fails.items() if yes})
    out = {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        sums = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                sums[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), found in out.items():
            if p == part:
                found.append(sums[order[step - 1]])
    return out


def collected(df):
    return {(r.part, r.filter_order, r.step): list(r)[3:] for r in df.collect()}


@pytest.fixture(scope="module")
def rows():
    """Documents made up for the test: each fails other filters; some are copies, also across languages and without id."""
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long + " #", long.upper(), "again " * 300, "short", "", None, " \t\n", "A B|C", long + " X" * 150, "again " * 300 + "%"]
    out = [(i, texts[i % len(texts)], ("en", "de", None, "")[i // 3 % 4]) for i in range(60)]
    return out + [(None, long, "en"), (None, "only here", "en"), (3, "again " * 300, "fr"), (3, "again " * 300, "fr")]


def test_every_step_of_every_order_equals_filtering_in_that_order(spark, rows):
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 40)] + [(3, None, 1), (5, 0, None), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = collected(audit_orders(failure_masks(docs, marks), FILTERS))
    assert found == plain_audit(rows, labels)


def test_every_order_is_in_one_interval_of_each_mask():
    for mask in range(1, 32):
        held = sorted(r for _, start, end in removal_intervals(mask, 5) for r in range(start, end))
        assert held == list(range(120))
    assert removal_intervals(0, 5) == []


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, fails int")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(failure_masks(docs, marks), FILTERS).collect() == []


def test_the_report_covers_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert collected(filter_interactions(spark, sf0001)) == plain_audit([tuple(r) for r in docs], [tuple(r) for r in labels])
