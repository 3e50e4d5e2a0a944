"""Text reports: token counts, an inverted index and host bucketing of URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.text import tokens
from emberline.sources.tables import read_table


def word_count(docs: DataFrame, text: str = "text", style: str = "whitespace") -> DataFrame:
    """Occurrences of every token (map-side combined before the shuffle)."""
    words = docs.select(F.explode(tokens(text, style)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def term_frequencies(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     style: str = "whitespace") -> DataFrame:
    """Long form of the index: one row per (term, document) with the count.

    Sorting a text's tokens puts equal ones side by side, so each text is counted
    by itself and no task holds the terms of all its texts.  Terms are dealt out
    once; counts of an id that comes several times are added up there.  Their
    partitions aren't merged into fewer, as postings take several times more
    memory than shuffle space.
    """
    words = docs.select(F.col(id_col).alias("doc_id"), F.sort_array(tokens(text, style)).alias("words"))
    first = F.transform("words", lambda word, i: F.when((i == 0) | (word != F.get("words", i - 1)), i))
    runs = words.select("doc_id", "words", F.array_compact(first).alias("starts"))
    counts = F.transform("starts", lambda start, i: F.struct(
        F.get("words", start).alias("term"), (F.coalesce(F.get("starts", i + 1), F.size("words")) - start).alias("n")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    terms = runs.select("doc_id", F.inline(counts)).repartition(partitions, "term")
    same = Window.partitionBy("term", "doc_id").orderBy("doc_id")
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return terms.select("term", "doc_id", F.sum("n").over(every).alias("freq"),
                        F.row_number().over(same).alias("nth")).where("nth = 1").drop("nth")


def inverted_index(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                   style: str = "whitespace") -> DataFrame:
    """For each term, its postings (doc_id, freq) sorted by document.

    Term and document stay separate key columns, so any term text survives.
    """
    tf = term_frequencies(docs, id_col, text, style)
    postings = F.sort_array(F.collect_list(F.struct("doc_id", "freq")))
    return tf.groupBy("term").agg(postings.alias("postings")).select(
        "term", "postings", F.size("postings").alias("documents"))


def host_buckets(pages: DataFrame, n: int = 8, url: str = "url") -> DataFrame:
    """Assign URLs to ``n`` buckets by host, so one host's URLs share a bucket."""
    host = F.lower(F.try_parse_url(F.col(url), F.lit("HOST")))
    host = F.when(F.length(host) > 0, host)
    bucket = F.when(host.isNotNull(), F.pmod(F.xxhash64(host), F.lit(n)).cast("int"))
    return pages.select("page_id", url, host.alias("host"), bucket.alias("bucket"))


def _documents(spark: SparkSession, root: str) -> DataFrame:
    # tokenizing is CPU-bound: make sure every core gets documents
    return read_table(spark, root, "documents").select("doc_id", "text")


def word_count_report(spark: SparkSession, root: str) -> DataFrame:
    return word_count(_documents(spark, root))


def inverted_index_report(spark: SparkSession, root: str) -> DataFrame:
    return inverted_index(_documents(spark, root))


def url_host_buckets(spark: SparkSession, root: str) -> DataFrame:
    return host_buckets(read_table(spark, root, "pages"))


# Runs of Unicode White_Space, written for RE2 (DuckDB), as in the Spark tokenizer.
_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

WORD_COUNT_SQL = f"""
WITH t AS (SELECT unnest(regexp_split_to_array(text, '{_WS}')) AS word FROM documents)
SELECT word, count(*)::BIGINT AS occurrences FROM t WHERE word <> '' GROUP BY word
"""

INVERTED_INDEX_SQL = f"""
WITH t AS (SELECT doc_id, unnest(regexp_split_to_array(text, '{_WS}')) AS term FROM documents),
f AS (SELECT term, doc_id, count(*)::BIGINT AS freq FROM t WHERE term <> '' GROUP BY ALL)
SELECT term, list({{'doc_id': doc_id, 'freq': freq}} ORDER BY doc_id) AS postings,
       CAST(count(*) AS INTEGER) AS documents
FROM f GROUP BY term
"""
