"""Small hand-made tables with odd rows: nulls, repeats, ties, empty and long texts, and extra columns."""

import random

import pytest


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


WORDS = [a + b for a in "ba ke lo mi nu ra se ti vo zu".split() for b in "n l r st mp k d sh".split()]


@pytest.fixture(scope="session")
def docs(spark):
    """Texts made up for the tests: originals, exact and near copies, shared lines and odd rows."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(30, 120)) for _ in range(30)]
    shared = sentence(rng, 40)
    near = texts[3].split()
    near[10] = "changed"
    texts += [texts[0], texts[0].upper(), " ".join(near), f"{texts[5]}\n{shared}", f"{shared}\n{texts[6]}", "", None, "   \n\n ", "one", "one",
              "tick tock " * 60, sentence(rng, 20_000)]
    rows = [(i, t, "xx", "made", 7.5, "x") for i, t in enumerate(texts)] + [(None, texts[1], None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, component double, id string")


@pytest.fixture(scope="session")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
