import os
import sys
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberline.llm.packing import WordIds, pack_documents, token_pieces
from emberline.llm.token_files import (NO_ID, decode_ids, documents_of, encode_ids, file_bytes, file_starts, read_token_files,
                                       tokens_on_disk, write_token_files)


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def plain_ids(vocabulary, text):
    return Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=40))
def test_numbers_of_every_size_come_back(numbers):
    control, codes = encode_ids(np.array(numbers, "<u4"))
    assert len(control) == -(-len(numbers) // 4)
    assert len(codes) == sum(max(1, -(-n.bit_length() // 8)) for n in numbers)
    found = decode_ids(np.frombuffer(control, np.uint8), np.frombuffer(codes + bytes(3), np.uint8), len(numbers))
    assert [int(x) for part in found for x in part] == numbers


def test_a_file_of_several_steps_comes_back():
    ids = np.random.default_rng(1).zipf(1.3, 2_500_003) % 49_000
    lengths = [0, 1, 1_500_000, 0, len(ids) - 1_500_001]
    raw = file_bytes([NO_ID, -5, 3, 4, 9], lengths, ids.astype("<u4").tobytes())
    assert len(raw) < 2 * len(ids)
    found = list(documents_of(raw))
    assert [(i, start, len(own) // 4) for i, start, own in found] == [
        (None, 0, 0), (-5, 0, 1), (3, 1, 1_500_000), (4, 1_500_001, 0), (9, 1_500_001, lengths[4])]
    assert b"".join(own for _, _, own in found) == ids.astype("<u4").tobytes()


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="not a file"):
        list(documents_of(b"something else that is long enough"))


ODD = ["a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>", "é é a b c \x1c x\x1cy", "ΣΑΣ Σ İstanbul ǅ",
       None, "", " \n", "don't I'LL 12 ½ ① q‍", "한 ﬁ Å"]


def test_ids_by_words_equal_those_of_whole_texts(vocabulary, documents):
    texts = ODD + [r.text for r in documents.collect()]
    words = WordIds(vocabulary, limit=20)
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(vocabulary, text)


def test_ids_of_any_latin_words_equal_the_tokenizers(vocabulary):
    whole, words = Tokenizer.from_str(vocabulary), WordIds(vocabulary, limit=50)
    letters = st.one_of(st.sampled_from("stdrevmlSTÉé'.,!$_<|>=-09"), st.characters(max_codepoint=0x370, exclude_categories=["Cs"]))

    @settings(max_examples=2000, deadline=None)
    @given(st.lists(st.text(letters, max_size=8), max_size=8).map(" ".join))
    def check(text):
        assert np.frombuffer(next(words.encode([text])), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids

    check()


def test_words_before_known_punctuation_need_only_the_merges(vocabulary):
    texts = ["end!! END### Élan, éé$$$ été.", "ÉTÉ!! the,"]
    want = [plain_ids(vocabulary, text) for text in texts]
    words = WordIds(vocabulary)
    list(words.encode(["!! ### , $$$ ."]))
    words.tokenizer = None
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)] == want


def test_remembered_words_take_little_memory(vocabulary):
    words = WordIds(vocabulary)
    for first in range(0, 500_000, 5000):  # made-up words, none of them twice
        list(words.encode([" ".join(f"{n:05x}".translate(str.maketrans("0123456789", "ghijklmnop")) for n in range(first, first + 5000))]))
    held = [words.known, words.before]
    assert sum(sys.getsizeof(d) + sum(map(sys.getsizeof, d)) + sum(map(sys.getsizeof, d.values())) for d in held) < 60e6


def test_packed_pieces_hold_the_tokenizers_ids(spark, vocabulary, documents):
    texts = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    want = {i: zlib.crc32(np.array([*plain_ids(vocabulary, t), 1], "<u4").tobytes()) for i, t in enumerate(ODD)}
    assert {r.doc_id: r.ids_crc32 for r in token_pieces(texts, vocabulary).collect()} == want
    assert {r.doc_id: r.ids_crc32 for r in pack_documents(texts, vocabulary).collect()} == want


@pytest.mark.parametrize("file_ids", [1, 500, 1 << 24])
def test_files_hold_all_documents_in_order(spark, vocabulary, documents, scratch, file_ids):
    path = f"{scratch}/files-{file_ids}"
    write_token_files(documents.withColumnRenamed("lang", "content"), vocabulary, path, file_ids=file_ids)
    starts = {(r.task, r.number): r.ids_before for r in file_starts(spark, path).collect()}
    found = sorted((starts[r.task, r.number] + r.start_in_file, r.doc_id, bytes(r.ids)) for r in read_token_files(spark, path).collect())
    order = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    at = 0
    for (start, doc_id, ids), row in zip(found, order, strict=True):
        assert (start, doc_id) == (at, row.doc_id)
        assert np.frombuffer(ids, "<u4").tolist() == [*plain_ids(vocabulary, row.text), 2]
        at += len(ids) // 4


def test_no_documents(spark, vocabulary, no_documents, scratch):
    write_token_files(no_documents, vocabulary, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").collect() == []


def test_the_table_is_read_back_from_files(spark, vocabulary, sf0001):
    docs = sorted(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    found = sorted(tokens_on_disk(spark, sf0001).collect())
    at = 0
    for row, got in zip(docs, found, strict=True):
        ids = [*plain_ids(vocabulary, row.text), 2]
        assert tuple(got) == (row.doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
