"""Vector codes against plain rounds over all rows."""

import hashlib
import math

import numpy as np
import pytest

from tally.llm import metric_tree
from tally.llm.metric_tree import build_tree, entry_codes, entry_totals
from tally.llm.vector_codes import compress_vectors


def brute(points, entries):
    distance = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("leaf", [1, 8, 128])
def test_trees_assign_like_all_distances(leaf, monkeypatch):
    monkeypatch.setattr(metric_tree, "LEAF", leaf)
    rng = np.random.default_rng(leaf)
    for n, width in ((1, 3), (5, 1), (400, 2), (3000, 8)):
        groups = rng.integers(-4000, 4000, (7, width))
        for points in (groups[rng.integers(0, 7, n)] + rng.integers(-300, 300, (n, width)), rng.integers(0, 4, (n, width)),
                       np.full((n, width), -7), np.where(rng.random((n, 1)) < 0.4, 5, rng.integers(-9, 9, (n, width)))):
            tree = build_tree(points)
            assert sorted(tree.rows.tolist()) == list(range(n))
            entries = np.concatenate([points[rng.integers(0, n, 10)], rng.integers(-4000, 4000, (6, width))])
            codes, errors = brute(points, entries)
            found, distance = entry_codes(tree, entries)
            assert (found == codes).all() and (distance == errors).all()
            sums, counts = entry_totals(tree, entries)
            assert (counts == np.bincount(codes, minlength=16)).all()
            assert all((sums[k] == points[codes == k].sum(axis=0)).all() for k in range(16))


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes of rows (id, vector, label) in ascending id order, by comparing every part with every entry."""
    points = np.array([[math.floor(4096 * x) for x in v] for _, v, _ in rows])
    cut = np.split(points, parts, axis=1)
    books = [part[:entries].copy() for part in cut]
    for _ in range(rounds):
        for part, book in zip(cut, books):
            codes, _ = brute(part, book)
            for k in set(codes.tolist()):
                book[k] = [int(t) // int((codes == k).sum()) for t in part[codes == k].sum(axis=0)]
    found = [brute(part, book) for part, book in zip(cut, books)]
    totals = {}
    for i, (_, _, label) in enumerate(rows):
        totals[label] = totals.get(label, 0) + sum(int(e[i]) for _, e in found)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {r[0]: ("".join(f"{c[i]:02x}" for c, _ in found), sum(int(e[i]) for _, e in found), totals[r[2]],
                   hashlib.sha256(text.encode()).hexdigest()) for i, r in enumerate(rows)}


SCHEMA = "vec_id long, embedding array<float>, label int, error string, code int"


def test_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 24))
    rows = [(i * 3, (centres[i % 9] + 0.2 * rng.normal(size=24)).astype(np.float32).tolist(), None if i % 5 == 0 else i % 4) for i in range(700)]
    rows += [(5000 + i, rows[1][1], 2) for i in range(300)]
    odd = [(1, None, 1), (2, [1.0, None] * 12, 1), (4, [float("nan")] * 24, 1), (5, [float("inf")] * 24, None), (7, [], 3), (None, rows[0][1], 1), (8, [1.0], 1)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows[::-1] + odd], SCHEMA).repartition(5)
    found = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in compress_vectors(df).collect()}
    assert found == plain_codes(rows)


def test_few_equal_or_no_vectors(spark):
    rows = [(i, [0.5] * 8, None) for i in range(3)]
    found = compress_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == {i: ("00" * 8, 0, 0) for i in range(3)}
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
