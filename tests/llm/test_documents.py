"""Operators over documents, compared with brute force on a small table with odd rows."""

import collections
import hashlib
import os
import re

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from emberline.llm import bpe, language, packing, repeats, shards, similar
from emberline.llm.exact import exact_duplicates
from emberline.session import work_path
from tests.llm.conftest import PROSE, rows_of_documents

ROWS = rows_of_documents()


def words(text):
    return (text or "").encode().split()


def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def ranks() -> list[bytes]:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("bits", [256, 4])
def test_equal_texts(documents, bits):
    """A digest of four bits makes different texts meet, which must not change the result."""
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    want = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[2], len(v)) for k, v in groups.items()}
    got = exact_duplicates(documents.withColumn("place", F.lit("x")).withColumn("kept", F.lit(0)), bits).collect()
    assert len(got) == len(ROWS)
    assert {r.text_sha256: (r.keep_id, r.group_size) for r in got} == want
    assert sum(r.kept for r in got) == len(want)


@pytest.mark.parametrize("block_rows", [2000, 1])
def test_similar_documents(documents, block_rows):
    got = {(r.doc_id, r.n_shingles): r for r in similar.link_documents(documents, block_rows=block_rows).collect()}
    for doc_id in (102, 103, 104):
        assert got[doc_id, 97].component_id == 102
    assert got[105, 0].kept and got[106, 0].kept and got[109, 1].n_shingles == 1 and got[110, 1].kept
    assert got[None, 1].component_id is None and got[None, 1].kept
    assert {r.component_id for r in got.values() if r.doc_id in (100, 101)} == {100, 101}


def test_sketches_agree_as_often_as_sets():
    random = np.random.default_rng(5)
    for size in (3, 40, 2000):
        pool = random.integers(0, 2**63, 2 * size, dtype=np.uint64)
        a, b = pool[:size], pool[size // 3:size + size // 3]
        truth = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        agree = np.mean([np.mean(similar.sketch(a + np.uint64(i)) == similar.sketch(b + np.uint64(i))) for i in range(20)])
        assert abs(agree - truth) < 0.05


@pytest.mark.parametrize("group_words", [3_000_000, 300])
def test_repeated_passages(documents, group_words):
    first = {}
    for doc_id, text, *_ in sorted(ROWS, key=lambda r: (r[0] is None, r[0])):
        own = words(text)
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i:i + 13]), doc_id)
    want = collections.Counter()
    for doc_id, text, *_ in ROWS:
        own = words(text)
        gone = [any(first[tuple(own[s:s + 13])] != doc_id for s in range(max(0, i - 12), min(i, len(own) - 13) + 1)) for i in range(len(own))]
        want[doc_id, len(own), sum(gone), b" ".join(w for w, g in zip(own, gone) if not g).decode()] += 1
    got = repeats.remove_repeats(documents, group_words=group_words, sample_words=20_000).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, b" ".join(words(r.text)).decode()) for r in got) == want


def test_shards_hold_every_row_once(spark, documents):
    paths = [work_path(spark, "shards") for _ in range(2)]
    runs = [shards.shuffle_into_shards(documents.withColumn("slot", F.lit(1)), p, 4, bucket_bytes=40_000).collect() for p in paths]
    assert collections.Counter((r.doc_id, r.text) for r in runs[0]) == collections.Counter(r[:2] for r in ROWS)
    places = collections.defaultdict(list)
    for r in runs[0]:
        places[r.shard].append(r.slot)
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))


def test_bpe_matches_the_library(documents):
    tokens = ranks()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for r in bpe.encode_documents(documents, tokens).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bpe.decode(r.ids, tokens) == (r.text or "").encode()


def test_packing_is_gapless_and_tight(documents):
    got = packing.pack_documents(documents, vocabulary(), room=64, cell_pieces=5000).collect()
    by_sequence = collections.defaultdict(list)
    for r in got:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= 1.05 * sum(r.length for r in got) / 64 + 2
    assert sorted(r.length for r in got if r.doc_id in (105, 106, 107)) == [1, 1, 1]


def test_languages_of_unseen_texts(spark, documents):
    learned = {lang: [r[1] for r in ROWS if r[2] == lang and r[0] is not None and r[0] < 24 and r[0] % 2] for lang in PROSE}
    got = {r.doc_id: r for r in language.identify_language(documents, learned).collect()}
    assert all(got[r[0]].lang_pred == r[2] for r in ROWS if r[0] is not None and r[0] < 24 and r[0] % 2 == 0)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (105, 106, 107, 108))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.identify_language(documents, {}).collect()} == {"und"}


def test_languages_are_learned_from_short_and_long_texts(spark, documents):
    """Posts and books made up for the test; the two words of Italian must not win other texts."""
    english, german = (PROSE[lang].split() for lang in ("en", "de"))
    posts = [" ".join(english[i:i + 6]) for i in range(len(english) - 5)]
    book = " ".join(german[i * 7 % len(german)] for i in range(3000))
    rows = [*((i, p, "en", "a", 1) for i, p in enumerate(posts)), (100, book, "de", "a", 1), (101, "ciao bella", "it", "a", 1), (102, "12", "xx", "a", 1)]
    sample = language.labelled_sample(spark.createDataFrame(rows, documents.schema))
    assert sorted(sample["en"]) == sorted(posts) and [len(t) for t in sample["de"]] == [3000] and sorted(sample) == ["de", "en", "it"]
    got = {r.doc_id: r.lang_pred for r in language.identify_language(documents, sample).where("doc_id < 24").collect()}
    assert got == {r[0]: r[2] for r in ROWS if r[0] is not None and r[0] < 24}


def test_labelled_sample_is_bounded(spark, documents):
    rows = [(i, f"word{i} " * 500, "en", "a", 1) for i in range(4000)]
    sample = language.labelled_sample(spark.createDataFrame(rows, documents.schema), characters=15_000)
    assert 9000 < sum(map(len, sample["en"])) < 18_000


def test_suffix_automaton_accepts_exactly_the_parts_of_a_text():
    text = [1, 2, 1, 1, 2, 3, 1, 2]
    moves = language.suffix_automaton(text)
    parts = {tuple(text[i:j]) for i in range(len(text)) for j in range(i, len(text) + 1)}
    found, open_now = set(), [((), 0)]
    while open_now:
        part, state = open_now.pop()
        found.add(part)
        open_now += [((*part, symbol), to) for symbol, to in moves[state].items()]
    assert found == parts


def test_empty_tables(spark, no_documents):
    assert exact_duplicates(no_documents).count() == 0
    assert similar.link_documents(no_documents).count() == 0
    assert repeats.remove_repeats(no_documents).count() == 0
    assert shards.shuffle_into_shards(no_documents, work_path(spark, "shards")).count() == 0
    assert packing.pack_documents(no_documents, vocabulary()).count() == 0
    assert bpe.encode_documents(no_documents, ranks()).count() == 0
    assert language.identify_language(no_documents, language.labelled_sample(no_documents)).count() == 0


def test_sets_of_a_large_batch_are_held_in_parts():
    batch = pd.DataFrame({"doc_id": range(1200), "text": [f"some words of text {i}" for i in range(1200)]})
    for step in (similar._signatures(4), similar._full_sets(4)):
        parts = [len(part) for part in step(iter([batch]))]
        assert sum(parts) == 1200 and max(parts) <= 500
