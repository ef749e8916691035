"""Small document tables with the odd rows that every text operator must take."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, id string, chunk int, row string, kept string, `a.b` int"


def made_up_text(rng: random.Random, words: int) -> str:
    """Random words, made up for the tests."""
    return " ".join(rng.choice(["The", "of", "été", "naïve", "dog,", "runs.\nA", "x1", "über", "señor", "zu"]) + str(rng.randint(0, 40)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    passage, base = made_up_text(rng, 70), made_up_text(rng, 90)
    out = [(7, None), (8, ""), (9, " \n\t "), (10, "one"), (11, "one"), (12, "ONE two"), (2**40, "é" * 60), (13, "é" * 90)]
    out += [(20 + i, base) for i in range(6)]  # exact copies
    out += [(40 + i, base.replace("The", "A", i)) for i in range(6)]  # near copies
    out += [(60 + i, f"{made_up_text(rng, 30 + i)} {passage} {made_up_text(rng, 5)}") for i in range(8)]  # a shared passage
    out += [(80, made_up_text(rng, 6000) + passage), (81, "long" * 5000), (82, passage[:49]), (83, passage[:50])]
    return out


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Columns beside the id and the text have names that operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", "x", 1, None, "k", 5) for i, t in odd_texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
