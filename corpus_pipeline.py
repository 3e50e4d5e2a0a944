"""From raw documents to packed training sequences.

Each stage takes what the one before kept.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.components import stored
from emberline.llm.exact import exact_duplicates
from emberline.llm.language import UNKNOWN, identify_language, labelled_sample
from emberline.llm.packing import pack_documents
from emberline.llm.repeats import remove_repeats
from emberline.llm.similar import link_documents
from emberline.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language; only null texts and texts without letters go, also if no document is labelled."""
    told = (F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")
    return identify_language(docs, labelled_sample(docs)).where(told).select(*docs.columns)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts differ in white space at most."""
    return exact_duplicates(docs).where("kept").select(*docs.columns)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group whose runs of five words are 80 % alike."""
    kept = link_documents(docs, width=5).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 13 words and more that an earlier one holds."""
    return remove_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of at most 4096."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as vocabulary:
        return pack_documents(docs, vocabulary.read())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
