"""Packing by pieces and by whole documents."""

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tally.llm.packing import Packer, pack_documents
from tally.llm.tokens import WordTokenizer
from tally.llm.whole_packing import fit, pack_whole_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assert_gapless(windows, size):
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= size


def fewest(lengths, size):
    """Fewest sequences by trying every way to put each length into an open sequence or a new one."""
    best = len(lengths)

    def place(i, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(lengths):
            best = len(fills)
            return
        for j in {f: j for j, f in enumerate(fills) if f + lengths[i] <= size}.values():
            place(i + 1, fills[:j] + [fills[j] + lengths[i]] + fills[j + 1:])
        place(i + 1, fills + [lengths[i]])

    place(0, [])
    return best


def test_fit_is_gapless_and_close_to_the_fewest():
    rng = random.Random(3)
    extra = 0
    for _ in range(150):
        lengths = [rng.choice([rng.randint(1, 100), rng.randint(34, 66), 100]) for _ in range(rng.randint(1, 9))]
        sequence, offset = fit(np.array(lengths), 100)
        windows = defaultdict(list)
        for s, o, n in zip(sequence.tolist(), offset.tolist(), lengths):
            windows[s].append((o, n))
        assert_gapless(windows, 100)
        over = len(windows) - fewest(sorted(lengths, reverse=True), 100)
        assert over <= 1
        extra += over
    assert extra <= 5


def test_large_pieces_alone_take_the_fewest_sequences():
    rng = random.Random(4)
    for _ in range(60):
        lengths = [rng.randint(34, 100) for _ in range(9)]
        assert fit(np.array(lengths), 100)[0].max() + 1 == fewest(sorted(lengths, reverse=True), 100)


def test_many_small_pieces_leave_no_room():
    lengths = np.random.default_rng(1).integers(1, 1500, 20_000)
    assert fit(lengths, 2048)[0].max() + 1 <= math.ceil(lengths.sum() / 2048) * 1.002
    assert [len(x) for x in fit(np.empty(0, np.int64), 2048)] == [0, 0]


def test_whole_documents_keep_their_ids(spark, docs, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = pack_whole_documents(docs, TOKENIZER).collect()
    windows, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    assert_gapless(windows, 2048)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        found = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in found] == [
            (k, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes())) for k, at in enumerate(range(0, len(ids), 2048))]
    assert len(pieces[None]) == 1
    assert len(windows) <= math.ceil(sum(r.length for r in rows) / 2048) + 1
    assert pack_whole_documents(docs.limit(0), TOKENIZER).count() == 0


def test_repeated_rows_are_packed_each_time(spark):
    docs = spark.createDataFrame([(1, "same words")] * 5 + [(None, None)] * 3, "doc_id long, text string")
    for pack in (pack_documents, pack_whole_documents):
        rows = pack(docs, TOKENIZER).collect()
        assert sorted(str(r.doc_id) for r in rows) == ["1"] * 5 + ["None"] * 3


def test_documents_are_packed_once_however_often_the_pieces_are_read(docs):
    for pack in (pack_documents, pack_whole_documents):
        plan = pack(docs, TOKENIZER)._jdf.queryExecution().executedPlan().toString()
        assert "FileScan parquet" in plan and "text#" not in plan


def test_pieces_are_gapless_and_hardly_padded(docs):
    windows = defaultdict(list)
    for r in pack_documents(docs.coalesce(1), TOKENIZER).collect():
        windows[r.sequence_id].append((r.offset, r.length))
    assert_gapless(windows, 2048)
    assert sum(sum(n for _, n in w) < 2048 for w in windows.values()) <= 1


def test_pieces_that_never_fit_together_are_cut():
    """Pieces of a little over half a window: the number of open windows stays bounded and all but the last are full."""
    packer, ids, windows = Packer(2048, 0, most_open=50), bytes(4 * 1100), []
    for i in range(3000):
        windows += packer.place((i, 0, ids, 1100))
        assert packer.n_open == sum(packer.levels) == sum(map(len, packer.open.values())) <= 50
    windows += packer.rest()
    assert len(windows) == math.ceil(3000 * 1100 / 2048)
    starts = defaultdict(list)
    for window in windows:
        for doc, start, part, _ in window:
            starts[doc].append((start, len(part) // 4))
    assert len(starts) == 3000
    assert_gapless(starts, 1100)
    assert all(sum(n for _, n in pieces) == 1100 for pieces in starts.values())


def test_kept_words_give_the_tokenizers_ids():
    """Made-up words of plain and odd letters, in a store that forgets."""
    rng, tokenizer = random.Random(5), WordTokenizer(TOKENIZER, most=100)
    words = ["".join(rng.choice("abcdEFÀéñßøŒıİΣςá'.,!?×<|>0189日\t ") for _ in range(rng.randint(1, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(30)) for _ in range(300)] + ["", " ", "\n\n", "<|endoftext|> x", "it's don't 'll"]
    for low in range(0, len(texts), 20):
        some = texts[low:low + 20]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(some)] == [tokenizer.whole(t) for t in some]
