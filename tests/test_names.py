"""Account names suggested for misspelt posting names, against a comparison of all pairs."""

import random
import unicodedata

import pytest

from tally.operators.names import suggest_names
from tally.schemas import ACCOUNTS, NAMED_POSTINGS


def folded(name):
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return " ".join(plain.lower().split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def misspelt(rng, name, n):
    for _ in range(n):
        i = rng.randrange(len(name) + 1)
        name = rng.choice([name[:i] + rng.choice("aeé 7") + name[i:], name[:i] + name[i + 1:], name[:i] + "x" + name[i + 1:]])
    return name


@pytest.mark.parametrize("distance, most_sent", [(0, 1000), (1, 1000), (2, 1000), (2, 0), (3, 0)])
def test_suggestions_equal_a_comparison_of_all_pairs(spark, monkeypatch, distance, most_sent):
    monkeypatch.setattr("tally.operators.names.MOST_SENT", most_sent)
    rng = random.Random(distance)
    # Made-up names: short ones, ones around the length at which the search changes its method, and long ones.
    names = ["", "a", "Zé", "Ana", "Conta Saúde", "CONTA SAUDE", "conta  saude", "日本 銀行", "💶💶"]
    names += ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (5, 12, *range(28, 38), 60, 200)]
    accounts = [(i, n, None) for i, n in enumerate(names + ["Ana", None])] + [(3, "Ana", None)]
    asked = [misspelt(rng, n, k) for n in names for k in (1, 2, 3)] + ["Ana", "nobody at all", None]
    postings = [(i, i, n, "deposit", None, None) for i, n in enumerate(asked)]
    expected = set()
    for name in {n for n in asked if n is not None} - set(names):
        near = {c: edits(folded(name), folded(c)) for c in names}
        best = min(near.values())
        hits = [c for c, d in near.items() if d == best <= distance]
        expected |= {(name, c, best, 2 if c == "Ana" else 1, asked.count(name)) for c in hits} or {(name, None, None, 0, asked.count(name))}
    found = suggest_names(spark.createDataFrame(postings, NAMED_POSTINGS), spark.createDataFrame(accounts, ACCOUNTS), distance).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
