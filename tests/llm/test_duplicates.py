"""Near-duplicate documents, lines and passages against brute force."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tally.llm import storage
from tally.llm.components import connected_components
from tally.llm.hashing import band_count, band_keys, text_blocks
from tally.llm.line_dedup import dedupe_lines
from tally.llm.membership import without
from tally.llm.near_documents import near_duplicate_documents
from tally.llm.repeats import remove_repeats
from tally.llm.similarity import similar_classes


def grams(text, n=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def classes(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 400)] + [(1, i) for i in range(2, 90)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 401)} | {i: 1 for i in range(1, 90)}


def test_components_run_one_python_step_in_a_task(spark, monkeypatch):
    from tally.llm import components

    plans = []

    def stored(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return storage.stored(df, label)

    monkeypatch.setattr(components, "stored", stored)
    links = spark.range(5).selectExpr("id AS a", "id + 1 AS b").mapInArrow(lambda batches: batches, "a long, b long")
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert max(plan.count("MapInArrow") for plan in plans) == 1


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {i: grams(t) for i, t in texts.items()}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = classes(sets, linked)
    found = {r.doc_id: r for r in near_duplicate_documents(docs).collect()}
    assert {i: r.class_id for i, r in found.items()} == root
    assert found[0].n_copies == 3 and found[0].n_links == 0
    assert found[3].n_links == 1


def test_a_large_group_of_different_near_copies_is_compared_in_chunks(spark, monkeypatch):
    from tally.llm import similarity

    monkeypatch.setattr(similarity, "CHUNK_GRAMS", 20_000)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + ["new%d" % i] + base[i + 1:])) for i in range(60)]
    found = near_duplicate_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and {r.n_links for r in found} == {59}


def test_members_of_one_chunk_are_counted_once(spark, monkeypatch):
    """Two near copies in a group cut into many chunks, so that both may fall into one."""
    from tally.llm import similarity

    monkeypatch.setattr(similarity, "CHUNK_GRAMS", 1500)
    rng = random.Random(9)
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(90)] for _ in range(20)]
    rows = [(2 * i + k, " ".join(t[:40] + [f"n{k}"] + t[41:])) for i, t in enumerate(texts) for k in range(2)]
    found = near_duplicate_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id // 2 * 2, r.class_id, r.n_links) for r in found} == {(2 * i, 2 * i, 1) for i in range(20)}


def test_small_groups_of_texts_are_compared_apart(spark):
    """Texts of many groups meet in few calls; only those of one group are compared."""
    letters = lambda texts: [np.unique(np.frombuffer(t.encode(), np.uint8)).astype(np.uint64) for t in texts.to_pylist()]
    rows = [(3 * g + k, 3 * g, 5, text) for g in range(100) for k, text in enumerate(["abcde", "edcba", "vwxyz"])]
    found = similar_classes(spark.createDataFrame(rows, "id long, component long, n_grams long, grams string"), 0.8, letters).collect()
    assert {(r.id, r["class"], r.n_links) for r in found} == {
        (3 * g + k, 3 * g + c, n) for g in range(100) for k, c, n in [(0, 0, 1), (1, 0, 1), (2, 2, 0)]}


def test_line_dedup_equals_all_pairs(spark):
    """Made-up documents of shared lines, some with a letter changed, against every pair of lines."""
    rng = random.Random(10)
    pool = [" ".join("".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(3, 9))) for _ in range(rng.randint(12, 18))) for _ in range(40)]
    changed = lambda line: line[:25] + "ZQ"[rng.randrange(2)] + line[26:]
    texts = ["\n".join(rng.choice([str, str.upper, changed])(rng.choice(pool)) for _ in range(rng.randint(0, 6))) for _ in range(60)]
    runs = lambda line: {line.lower()[i:i + 5] for i in range(len(line) - 4)}
    lines = [(i, j, runs(line)) for i, t in enumerate(texts) for j, line in enumerate(t.split("\n")) if line]
    linked = [(a, b) for a, (_, _, x) in enumerate(lines) for b, (_, _, y) in enumerate(lines[:a]) if len(x & y) >= 0.8 * len(x | y)]
    root = classes(range(len(lines)), linked)
    gone = {lines[k][:2] for k in root if root[k] != k}
    expected = {i: "\n".join(line for j, line in enumerate(t.split("\n")) if (i, j) not in gone) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in enumerate(texts)], "doc_id long, text string, line_doc int, lines_out int, n_removed int")
    found = dedupe_lines(docs).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert all((r.line_doc, r.lines_out) == (1, 2) for r in found) and sum(r.n_removed for r in found) == len(gone)


def test_rows_left_keep_a_users_columns(spark):
    docs = spark.createDataFrame([(i, i, i) for i in range(5)] + [(None, 7, 7)], "doc_id long, maybe int, GONE int")
    left = without(docs, docs.select("doc_id").where("doc_id IN (1, 3)"))
    assert left.columns == docs.columns and {tuple(r) for r in left.collect()} == {(0, 0, 0), (2, 2, 2), (4, 4, 4), (None, 7, 7)}


def test_lines_keep_their_first_copy(docs, texts):
    rows = {r.doc_id: r for r in dedupe_lines(docs).collect() if r.doc_id is not None}
    assert rows[30].text == "" and rows[30].n_removed == 1
    assert rows[32].text == "" and rows[3].text == texts[3]
    assert rows[33].text == texts[33].split("\n")[1] and rows[34].text == ""
    assert rows[36].text is None and rows[37].text == texts[37]
    assert rows[0].component == 7.5 and rows[0].id == "x"


def test_a_short_line_with_one_typo_is_a_copy(spark):
    """Made-up lines of 60 letters, each followed by a copy with one wrong letter."""
    rng = random.Random(8)
    lines = ["".join(rng.choice("abcdefgh ijklmnop") for _ in range(60)).replace("  ", "qr") for _ in range(100)]
    rows = [(i, line) for i, line in enumerate(lines)] + [(100 + i, line[:30] + "Z" + line[31:]) for i, line in enumerate(lines)]
    found = {r.doc_id: r.n_removed for r in dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[i] for i in range(100)) == 0 and sum(found[i] for i in range(100, 200)) >= 97


@pytest.mark.parametrize("n_grams", [9, 18, 45, 180, 900])
def test_recall_of_bands_holds_for_every_length(n_grams):
    """Pairs of sets that share eight of ten values, in as many bands as a recall of 0.995 takes."""
    rng = np.random.default_rng(n_grams)
    shared, own = n_grams * 8 // 9, n_grams // 9
    sets = []
    for _ in range(1000):
        values = rng.integers(0, 1 << 63, shared + 2 * own, dtype=np.uint64)
        sets += [values[:n_grams], np.concatenate([values[:shared], values[n_grams:]])]
    keys = band_keys(np.concatenate(sets), np.arange(2001) * n_grams, band_count(0.8, 8, 0.995), 8)
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() >= 0.985


def test_repeats_match_a_scan_in_order(docs, texts):
    found, seen = {r.doc_id: r for r in remove_repeats(docs).collect()}, set()
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                gone.update(range(s, s + 20))
            seen.add(window)
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("job", [near_duplicate_documents, dedupe_lines, remove_repeats])
def test_an_empty_table_gives_an_empty_result(docs, job):
    assert job(docs.limit(0)).count() == 0


def test_few_candidates_need_no_filter(docs, monkeypatch):
    from tally.llm import near_documents

    monkeypatch.setattr(near_documents, "id_filter", None)
    classes = {r.doc_id: r.class_id for r in near_documents.near_duplicate_documents(docs).collect()}
    assert classes[30] == classes[31] == 0 and classes[32] == 3


def test_keys_of_lines_are_made_and_dealt_in_one_python_step(docs, monkeypatch):
    from tally.llm import line_dedup

    plans = []

    def components(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return connected_components(links)

    monkeypatch.setattr(line_dedup, "connected_components", components)
    line_dedup.dedupe_lines(docs)
    assert [plan.count("MapInArrow") for plan in plans] == [1]


def test_texts_are_hashed_in_small_blocks():
    sizes = [len(block.data) for block in text_blocks(pa.array(["some words "] * 60_000))]
    assert sum(sizes) == 660_000 and max(sizes) <= 1 << 18
