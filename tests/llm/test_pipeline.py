from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, documents):
    docs, left = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        left[name] = docs.count()
        if name != "packing":
            assert docs.columns == documents.columns
    assert left["language"] == 33
    assert left["exact duplicates"] == 31
    assert left["near duplicates"] == left["repeated passages"] == 30
    assert left["packing"] >= 30


def test_texts_that_differ_in_more_than_a_fifth_of_their_runs_of_five_words_stay(spark, documents):
    """One changed word in 44 leaves 82 % of the runs of four words alike, but 78 % of those of five; in 60 words it leaves 84 %."""
    rows = []
    for first, n in ((0, 44), (10, 60)):
        words = [f"w{first}x{i}" for i in range(n)]
        rows += [(first, " ".join(words), "en", "a", 1), (first + 1, " ".join([*words[:20], "changed", *words[21:]]), "en", "a", 1)]
    docs = spark.createDataFrame(rows, documents.schema)
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_similar_texts(spark, docs, "").collect()) == [0, 1, 10]


def test_documents_without_any_label_stay(spark, documents):
    docs = documents.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, "").count() == 33
