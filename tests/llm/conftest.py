import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Two made-up languages, each with its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re", "so"], "bb": ["sch", "ung", "eit", "auf", "zw", "ich"]}


def sentence(language: str, n_words: int, rng: random.Random) -> str:
    syllables = SYLLABLES[language]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words))


@pytest.fixture()
def write_tables(spark, scratch):
    """Write named tables of (rows, schema) and return their folder."""

    def write(**tables) -> str:
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write
