import random
import time

import numpy as np
import pytest

from emberline.llm import language
from emberline.llm.language import PhraseReader, identify_language


def plain_phrases(text, labelled, block):
    """Phrases counted by looking for each of them in the labelled text; a letter that isn't there opens the next one."""
    count = 0
    for first in range(0, len(text), block):
        count, phrase = count + 1, ""
        for letter in text[first:first + block]:
            if phrase + letter in labelled:
                phrase += letter
            else:
                count, phrase = count + 1, letter if letter in labelled else ""
    return count


def texts_in(letters, seed, n, length):
    """Words made up for the test from the given letters."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(letters, k=pick.randint(1, 4))) for _ in range(150)]
    return [" ".join(pick.choices(words, k=length)) for _ in range(n)]


@pytest.mark.parametrize("columns", [3, 8, 128])
def test_phrases_equal_a_search_for_each(monkeypatch, columns):
    monkeypatch.setattr(language, "COLUMNS", columns)
    labelled = {"a": texts_in("abcdefgh", 1, 3, 60), "b": texts_in("efghijkl", 2, 3, 60)}
    reader = PhraseReader(labelled)
    texts = texts_in("abcdefghijklz", 3, 10, 30) + texts_in("abcdefgh", 1, 4, 400) + ["", "a", " b"]
    found = reader.phrases([reader.points(t) for t in texts])
    for text, counts in zip(texts, found):
        for k, lang in enumerate(reader.languages):
            want = plain_phrases(text, "\0".join(labelled[lang]) + "\0", language.BLOCK)
            assert round(counts[k] / reader.weight[k]) == want, (text, lang)


def test_thousands_of_letters_stay_small_and_are_told_apart(spark):
    signs = [chr(0x4E00 + i) for i in range(3000)]
    labelled = {"signs": texts_in(signs[:2000], 4, 12, 1000), "more": texts_in(signs[1000:], 5, 12, 1000), "en": texts_in("abcdefghijklmnop", 6, 12, 1000)}
    began = time.monotonic()
    reader = PhraseReader(labelled)
    assert time.monotonic() - began < 30
    assert sum(part.nbytes for table in reader.tables for part in table) < 200e6
    rows = [(i, lang, text) for lang, seed, letters in (("signs", 4, signs[:2000]), ("more", 5, signs[1000:]), ("en", 6, "abcdefghijklmnop"))
            for i, text in enumerate(texts_in(letters, seed, 20, 40))]
    found = identify_language(spark.createDataFrame(rows, "doc_id long, lang string, text string"), labelled).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) == 1
