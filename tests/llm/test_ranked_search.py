"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from tally.llm import ranked_search
from tally.llm.ranked_search import rank_documents, terms_of


def plain_terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranks(docs, items, most=50):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t)]
    n_docs, n_all = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 100 - 50 + 50 * c.total() * n_docs // n_all
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                                * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(plain_terms(text)) & c.keys()), doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1)}
    return found


def test_terms_of_odd_texts():
    texts = ["", "Ab-cd_EF 12,x", "naïve ÉÀ日本 x\x00y\x7fz", " " * 50, "w" * 40, "a b " * 99]
    for text in texts:
        for step in (1, 7, 1 << 20):
            assert [w.decode() for words in terms_of(text.encode(), step) for w in words] == plain_terms(text)


@pytest.mark.parametrize(("segment", "block", "items"), [(10_000, 256, 1000), (97, 5, 7)])
def test_ranks_equal_plain_scores(spark, monkeypatch, segment, block, items):
    """Made-up texts with common and rare words, copies, ties and odd rows, at two sizes of lists and blocks."""
    for name, value in (("SEGMENT", segment), ("BLOCK", block), ("ITEMS", items)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(segment)
    words = [f"w{i}" for i in range(400)] + ["Ü", "zwölf"]
    text = lambda n: rng.choice([" ", "; "]).join(words[min(int(rng.paretovariate(0.6)) - 1, 401)].upper() for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40, 90]))) for i in range(500)]
    docs += [(1000 + i, docs[7][1]) for i in range(90)] + [(2000, None), (2001, ""), (2002, "--"), (2003, text(20_000)), (2003, "w1 w2")]
    asked = [(i, text(rng.randint(3, 30))) for i in range(25)] + [(90, docs[7][1]), (91, ""), (92, "unheard of"), (93, "w0")]
    made = spark.createDataFrame([(i, t, 1, "x") for i, t in docs + [(None, "w1")]], "doc_id long, text string, score int, item_id string")
    bench = spark.createDataFrame([(i, t, 1) for i, t in asked + [asked[0], (94, None), (None, "w1")]], "item_id long, text string, rank int")
    found = {tuple(r) for r in rank_documents(made.repartition(3), bench).collect()}
    assert found == plain_ranks(docs, asked)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    some = spark.createDataFrame([(1, "a b", 1)], "doc_id long, text string, item_id long")
    assert [rank_documents(a, b).count() for a, b in ((none, some), (some, none), (none, none), (some, some))] == [0, 0, 0, 1]
