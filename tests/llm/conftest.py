import pytest

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, hash string, _cover string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) or (id, text, source), with other columns
    that are named like ones the operators use themselves."""

    def make(*rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", None, "r", "h", "c") for r in rows]
        return spark.createDataFrame(full, DDL)

    return make


def words(seed: int, count: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    import random

    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(count)]
