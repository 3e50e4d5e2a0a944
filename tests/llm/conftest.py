import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

PROSE = {
    "en": "the quick brown fox jumps over the lazy dog while the children watch from the old wooden bridge near the river",
    "de": "der schnelle braune fuchs springt ueber den faulen hund und die kinder schauen von der alten holzbruecke zu",
}


def rows_of_documents() -> list[tuple]:
    """Documents made up for the tests: copies, near copies, shared passages and odd texts."""
    rows, n = [], 0
    for lang, prose in PROSE.items():
        words = prose.split()
        for k in range(12):
            text = " ".join(words[(k * 5 + i * 11) % len(words)] + ("" if i % 3 else str(k)) for i in range(60))
            rows.append((n, text, lang, "web", len(text)))
            n += 1
    shared = " ".join(f"shared{i}" for i in range(20))
    base = [f"word{i}" for i in range(100)]
    near = base[:50] + ["changed"] + base[51:]
    rows += [(100, shared + " first" * 12, "en", "web", 1), (101, "second " * 12 + shared, "en", "web", 1),
             (102, " ".join(base), "en", "a", 1), (103, " ".join(near), "en", "a", 1), (104, "\n".join(base) + "  ", "en", "a", 1),
             (105, None, None, None, None), (106, "", "en", "a", 0), (107, " \t\n", "en", "a", 3), (108, "12 34 !?", "en", "a", 8),
             (109, "Ünï 😀 <|endoftext|>", None, "b", 5), (110, "long " * 30000, "en", "b", 1), (None, "no id at all", "en", "b", 1),
             (102, " ".join(base), "en", "a", 1)]
    return rows


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(rows_of_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
