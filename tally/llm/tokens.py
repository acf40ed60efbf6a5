"""Token ids of many texts at a fraction of the tokenizer's own cost."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np

#: Latin letters that have one lower case each and no combining form, then closing marks.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class WordTokenizer:
    """Token ids of texts, as packed 32-bit numbers, from a tokenizer that never joins text across blanks.

    Most words of a text have been seen before, so their ids are kept and only new words are tokenised. Plain words go
    straight to the merge table where that gives what the whole tokenizer gives; ``_agrees`` tries it first. Other words go
    through the whole tokenizer, many in one call with a mark, a token of its own, between them. Of the words kept, those
    that the last ``most`` different ones don't include are forgotten.
    """

    MARK = "×"
    SAMPLE = "the Token izers' Été naïve, ÀÖØ-öø ñandú... straße why?! x Internationally end."

    def __init__(self, path: str, most: int = 300_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = str.maketrans({c: spell(chr(c).lower())[0][0] for c in (*range(65, 91), *range(0xC0, 0x100))})
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.marks = {"": b""}
        self.most = most
        (self.mark,) = self.whole(self.MARK)
        self.direct = self._agrees()

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype="<u4").tobytes()

    def _plain(self, word: str) -> bytes | None:
        if not (found := _PLAIN.fullmatch(word)):
            return None
        letters, marks = found.groups()
        if marks not in self.marks:
            self.marks[marks] = self._packed(self.whole(marks))
        return b"".join([t.id.to_bytes(4, "little") for t in self.merge(letters.translate(self.letters))]) + self.marks[marks]

    def _agrees(self) -> bool:
        words = [w for w in self.SAMPLE.split() if _PLAIN.fullmatch(w)]
        return all(self._plain(w) == self._packed(self.whole(w)) for w in words)

    def learn(self, words: set[str]) -> None:
        rest = []
        for word in words:
            ids = self.older.get(word)
            if ids is None and self.direct:
                ids = self._plain(word)
            if ids is not None:
                self.known[word] = ids
            elif self.MARK in word or "<|" in word:
                self.known[word] = self._packed(self.whole(word))
            else:
                rest.append(word)
        for i in range(0, len(rest), 2000):
            some = rest[i:i + 2000]
            ids = np.array(self.whole(f" {self.MARK} ".join(some)), dtype="<u4")
            marks = np.flatnonzero(ids == self.mark)
            starts, ends = np.append(0, marks + 1) * 4, np.append(marks, len(ids)) * 4
            packed = ids.tobytes()
            self.known.update(zip(some, (packed[a:b] for a, b in zip(starts.tolist(), ends.tolist())), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, little-endian."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > self.most:
            self.known, self.older = {"": b""}, self.known
        self.learn(set().union(*split).difference(self.known))
        known = self.known.__getitem__
        for words in split:
            yield b"".join(map(known, words))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, with the words it knows; one for all tasks that a Python worker runs in turn."""
    return WordTokenizer(path)
