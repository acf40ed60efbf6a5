"""Scoring, decontamination, packing, quotations, archives and vector search."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import ahocorasick
import numpy as np

from tally.llm.archive import find_captures, read_archives, write_archives
from tally.llm.decontaminate import Item, benchmark_matches, decontaminate, find_items
from tally.llm.language_model import score_texts
from tally.llm.neighbours import nearest_neighbours
from tally.llm.packing import pack_documents
from tally.llm.quality import score_quality
from tally.llm.threads import link_quotations
from tally.llm.trie import EliasFano

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_elias_fano_answers_like_the_list():
    rng = np.random.default_rng(0)
    for top, n in ((100, 50), (10**6, 500), (2**32, 2000), (300, 300)):
        values = np.unique(rng.integers(0, top, n))
        packed, place = EliasFano(values), {v: i for i, v in enumerate(values.tolist())}
        asked = np.concatenate([values, rng.integers(0, top, 500)])
        assert (packed.at(np.arange(len(values))) == values).all()
        assert packed.find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_language_model_base_score_and_gain(docs, texts):
    tokens = {i: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(counts.values())
    for r in score_texts(docs).collect():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert abs(r.base_score - base) < 1e-6 * abs(base) + 1e-9
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]), total)
        assert r.held_out or r.score > r.base_score


def test_language_model_scores_match_the_formula_for_any_number_of_parts(spark, docs, texts, monkeypatch):
    tokens = {i: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [None] for i, t in texts.items()}
    train = [ws for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10]
    words, pairs = Counter(w for ws in train for w in ws), Counter(p for ws in train for p in zip([None, *ws], ws))
    kinds, sizes = Counter(c for c, _ in pairs), Counter(pairs.values())
    discount = min(0.99, max(0.1, (sizes[1] + 1) / (sizes[1] + 2 * sizes[2] + 1)))

    def chance(c, w):
        alone = (words[w] + 0.1) / (sum(words.values()) + 0.1 * (len(words) + 1))
        return (max(0, pairs[c, w] - discount) + discount * kinds[c] * alone) / words[c] if words[c] else alone

    exact = {i: sum(math.log10(chance(c, w)) for c, w in zip([None, *ws], ws)) for i, ws in tokens.items()}
    for parts in (1, 40):
        monkeypatch.setattr("tally.llm.language_model.parts_of", lambda _: parts)
        found = {r.doc_id: r.score for r in score_texts(docs).collect()}
        assert all(abs(found[i] - exact[i]) < 1e-3 * abs(exact[i]) + 1e-3 for i in exact)


def distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[:], i
        for j, b in enumerate(text, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b))
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(1)
    for _ in range(100):
        item, text = ("".join(rng.choice("ab c") for _ in range(n)) for n in (rng.randint(1, 70), rng.randint(0, 90)))
        assert Item(0, item, 0.1).distance(text)[0] == distance(item, text)


def test_edited_benchmark_items_are_found(spark, docs, texts):
    item = "what is the name of the longest river that crosses three countries on its way"
    edited = item.replace("longest", "lonGgest").replace("three", "thre")
    more = spark.createDataFrame([(900, f"{texts[2]} {edited.upper()} {texts[4]}"), (901, texts[2][:50] + item[:40])], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item), (2, "short"), (3, None), (None, item)], "item_id long, text string")
    both = docs.select("doc_id", "text").union(more)
    assert [(r.doc_id, r.item_id, r.distance) for r in benchmark_matches(both, items).collect()] == [(900, 1, 2)]
    assert decontaminate(both, items).count() == both.count() - 1


def test_items_with_a_tenth_of_their_letters_changed_are_found(spark):
    """Made-up items of 30 to 300 letters with every tenth letter wrong, and the same with one more."""
    rng = random.Random(5)
    items = ["".join(rng.choice("abcdefghijklmnop") for _ in range(n)) for n in range(30, 301, 10)]
    edited = ["".join("z" if i % 10 == 5 else c for i, c in enumerate(item)) for item in items]
    rows = [(i, f"before {t} after") for i, t in enumerate(edited)] + [(100 + i, f"before {t[:12]}z{t[13:]} after") for i, t in enumerate(edited)]
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found.collect()) == [(i, i, len(t) // 10) for i, t in enumerate(items)]


def test_randomly_edited_items_are_found_up_to_the_budget():
    """Made-up items with random edits, in a text of the same letters."""
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcde ") for _ in range(n))
    for _ in range(150):
        item = Item(0, letters(rng.randint(30, 120)), 0.1)
        edited = list(item.text)
        for _ in range(rng.randint(0, item.budget + 2)):
            edited[rng.randrange(len(edited))] = rng.choice(["", "x", "xa"])
        text = letters(40) + "".join(edited) + letters(40)
        automaton = ahocorasick.Automaton()
        for piece, offset in item.pieces():
            automaton.add_word(piece, [*automaton.get(piece, []), (0, offset, len(piece))])
        automaton.make_automaton()
        best = distance(item.text, text)
        assert find_items(text, automaton, [item]).get(0, (None,))[0] == (best if best <= item.budget else None)


def test_packing_is_an_exact_cover(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [r for r in pack_documents(docs, TOKENIZER).collect() if r.doc_id is not None]
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert all(sum(n for _, n in w) <= 2048 for w in windows.values())


def test_quality_is_learned_and_held_out(spark):
    rng = random.Random(2)
    # Made-up good and bad texts: plain sentences, and shouted symbols.
    rows = [(i, " ".join(rng.choice(["river", "stone", "walks", "the", "of"]) + (" " if i % 2 else "!!$ ") for _ in range(rng.randint(20, 200)))) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(5, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert sum(found[i].predicted == i % 2 for i in range(400) if found[i].held_out) >= 0.95 * sum(found[i].held_out for i in range(400))
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == 402
    assert score_quality(docs, labels.limit(0)).count() == 402


def test_quotations_link_replies(spark):
    # Made-up mail turns.
    rows = [(1, 0, "a", "Hello there"), (1, 1, "b", "Fine\n> hello   there"), (1, 2, "a", "Good\n> Fine\n>> Hello there"), (1, 3, "c", "Lost\n> never said"),
            (1, 4, "a", "Hello there"), (1, 5, "b", "Again\n> Hello there"), (2, 0, "a", None), (2, 1, "b", "> "), (None, None, None, "x")]
    found = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.depth) for r in link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1, 1] == ("Fine", 0, 0, 1) and found[1, 2] == ("Good", 1, 0, 2) and found[1, 3] == ("Lost", None, 3, 0)
    assert found[1, 5] == ("Again", 4, 4, 1) and found[2, 1] == ("", None, 1, 0) and found[None, None][0] == "x"


def test_quotations_in_part_link_replies(spark):
    """Made-up mail turns that quote a paragraph, answer passages in turn, quote two messages, and quote below an empty level."""
    rows = [(1, 0, "a", "Where do we meet?\nAnd who brings\nthe maps?\n\nBring a coat."), (1, 1, "b", "I will.\n> bring a coat."),
            (1, 2, "c", "> Where do we meet?\nAt the bridge.\n> And who brings\n> the maps?\nI do."), (1, 3, "a", "Good, both.\n> I will.\n\n> At the bridge.\n> I do."),
            (1, 4, "b", "Late answer\n> \n> > At the bridge."), (1, 5, "c", "Fine\n> At the bridge.\n> > Where do we meet?\n> I do.")]
    found = link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: r.reply_to for r in found} == {0: None, 1: 0, 2: 0, 3: 2, 4: 2, 5: 2}
    assert {r.thread for r in found} == {0}


def test_long_chains_of_quotations_reach_their_start(spark):
    """Made-up messages, each quoting the one before it."""
    rows = [(1, i, "a", f"message {i}" + (f"\n> message {i - 1}" if i else "")) for i in range(21)]
    found = link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.turn, r.thread, r.depth) for r in found] == [(i, 0, i) for i in range(21)]


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é" + "long " * 40
    rows = [(3, "http://b.example.org/x?q#f", page), (1, "https://a.example.org/", page), (2, None, None), (5, "http://b.example.org/x?q", "short"), (6, "http://z.org", "short"), (None, "http://q.org", "x")]
    folder = str(tmp_path / "archives")
    directory = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, block_records=2)
    found = {r.page_id: (r.payload and r.payload.decode(), r.payload_bytes, r.record_type, r.refers_to) for r in read_archives(directory, folder).collect()}
    size = len(page.encode())
    assert found == {1: (page, size, "response", None), 3: (None, size, "revisit", 1), 2: (b"", 0, "response", None), 5: ("short", 5, "response", None), 6: ("short", 5, "response", None)}
    wanted = spark.createDataFrame([("http://B.example.org/x?q",), ("http://none.org",)], "url string")
    assert sorted(r.page_id for r in find_captures(directory, folder, wanted).collect()) == [3, 5]


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 16)).astype(np.float32)
    vectors[100:130] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(float)
    norms = np.sqrt((exact ** 2).sum(axis=1))
    hits = 0
    for q in range(0, 600, 50):
        scores = (exact * exact[q]).sum(axis=1) / (norms * norms[q])
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        hits += len({i for _, i in best} & {i for i, _ in found[q]})
    assert hits >= 0.9 * 60 and set(found) == set(range(0, 600, 50))
    assert [i for i, _ in found[100]] == [7, 101, 102, 103, 104]
