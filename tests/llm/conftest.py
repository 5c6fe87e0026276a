import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, n int, n_copies int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text, source), with further columns whose names operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, text, "en", source, len(text or ""), "own", 1, 7) for i, text, source in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    long = " ".join(f"w{i * i % 977}" for i in range(30_000))
    said = " ".join(f"word{i}" for i in range(60))
    return [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, long, "b"), (5, said, "b"), (5, said, "b"), (6, said, None), (7, "few words", "c"), (None, said, "a")]
