"""Columns of the input keep their values, also if an operator uses the same names inside."""

import pytest
from pyspark.sql import functions as F

from emberline.llm import exact, html, repeats, shards, urls

DOCUMENT_JOBS = {
    "exact": (lambda docs, folder: exact.exact_duplicates(docs), ["digest", "Place", "n_points", "content"]),
    "repeats": (lambda docs, folder: repeats.remove_repeats(docs), ["repeat_id", "repeat_check", "repeat_places"]),
    "shards": (lambda docs, folder: shards.shuffle_into_shards(docs, folder + "/shards"), ["total", "place", "bucket", "record", "before"]),
}


@pytest.mark.parametrize("name", sorted(DOCUMENT_JOBS))
def test_documents_keep_their_columns(documents, scratch, name):
    job, names = DOCUMENT_JOBS[name]
    given = documents.select("doc_id", "text", *[F.concat(F.lit(n), F.coalesce("doc_id", F.lit(-1))).alias(n) for n in names])
    rows = job(given, scratch).select("doc_id", *names).collect()
    assert len(rows) == documents.count()
    assert all(r[n] == f"{n}{-1 if r.doc_id is None else r.doc_id}" for r in rows for n in names)


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([("http://a.org/fr/", "<p>Text</p>", "x", "y", "z"), (None, None, None, None, None)],
                                  "url string, html string, spread_verdict string, wrapper_path string, wrapper_host string")
    for result in (urls.judge_urls(pages, urls.RULES), html.extract_text(pages)):
        assert sorted(map(repr, result.select(pages.columns).collect())) == sorted(map(repr, pages.collect()))
