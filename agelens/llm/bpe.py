"""Byte-pair merge tables and the test whether two tokens may stand side by side."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

NEVER = 1 << 60
FINAL = 256  # added to the code of a word's last symbol where the vocabulary marks word ends


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in shown}
    for k, b in enumerate(b for b in range(256) if b not in letters):
        letters[b] = chr(256 + k)
    return [letters[b] for b in range(256)]


class Remembered(dict):
    """Results by word, up to about `room` bytes. When full, words not asked for since the last time are forgotten, which only costs time.

    Long words, such as whole passages of a script without spaces, hardly ever come again and are not kept.
    """

    ENTRY, LETTER, LONGEST = 300, 8, 64  # bytes of an entry, and more for each of its letters; letters of a word that is kept

    def __init__(self, compute: Callable, room: int = 128 << 20):
        super().__init__()
        self._compute, self._room, self._held, self._older = compute, room // 2, 0, {}

    def __missing__(self, word):
        value = self._older.get(word)
        if value is None:
            value = self._compute(word)
        size = 0 if isinstance(word, int) else len(word)
        if size <= self.LONGEST:
            self._held += self.ENTRY + self.LETTER * size
            if self._held > self._room:
                self.forget(dict(self))
            self[word] = value
        return value

    def forget(self, older: dict | None = None) -> None:
        self.clear()
        self._held, self._older = 0, older or {}


class MergeTable:
    """A byte-pair vocabulary whose tokens are strings with one character per symbol.

    A symbol is a byte, or a byte plus ``FINAL`` for the last byte of a word if
    the vocabulary marks word ends. ``tokens`` holds only tokens that byte-pair
    merging really yields for their own text. ``fits[left << 20 | right]`` tells
    whether merging the joined text of two tokens gives just these two tokens.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.end_mark = model.get("end_of_word_suffix") or ""
        self.names = {i: name for name, i in model["vocab"].items()}
        self._bytes = {letter: chr(b) for b, letter in enumerate(byte_letters())}
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            l, r = model["vocab"][left], model["vocab"][right]
            self.ranks[l, r] = rank
            self.parts[model["vocab"][left + right]] = (l, r, rank)
        self._edges: dict[tuple[int, int], tuple] = {}
        self.fits = Remembered(lambda pair: self._apart(pair >> 20, pair & 0xFFFFF))
        reached: dict[int, bool] = {}
        for i in sorted(self.names, key=lambda i: self.parts.get(i, (0, 0, -1))[2]):
            part = self.parts.get(i)
            reached[i] = part is None or (reached[part[0]] and reached[part[1]]
                                          and self._apart(part[0], part[1], part[2]))
        self.tokens = {self._symbols(name): i for i, name in self.names.items() if reached[i]}

    def _symbols(self, name: str) -> str:
        ends = bool(self.end_mark) and name.endswith(self.end_mark)
        text = "".join(self._bytes[c] for c in (name[: -len(self.end_mark)] if ends else name))
        return text[:-1] + chr(ord(text[-1]) + FINAL) if ends else text

    def word_symbols(self, word: str) -> str:
        """The symbols of one word of a text."""
        text = word.encode("utf-8", "replace").decode("latin-1")
        return text[:-1] + chr(ord(text[-1]) + FINAL) if self.end_mark else text

    def _edge(self, token: int, side: int) -> tuple:
        """Tokens that stand at one edge while merging builds `token`, each with the rank of the merge that ends it."""
        if (token, side) not in self._edges:
            chain, until, t = [], NEVER, token
            while True:
                chain.append((t, until))
                if t not in self.parts:
                    break
                until, t = self.parts[t][2], self.parts[t][side]
            self._edges[token, side] = tuple(reversed(chain))
        return self._edges[token, side]

    def _apart(self, left: int, right: int, below: int = NEVER) -> bool:
        """Whether no merge of a rank under `below` joins the two texts across their boundary.

        Merges run by rank, and leftmost first within one rank. So a pair that
        meets at the boundary merges unless either of its tokens is used up
        before; at equal rank the merge further left comes first.
        """
        a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            rank = self.ranks.get((x, y))
            if rank is not None and rank < below and rank < x_ends and rank <= y_ends:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1


@functools.lru_cache(maxsize=2)
def merge_table(tokenizer_json: str) -> MergeTable:
    """One table per Python worker and vocabulary."""
    return MergeTable(tokenizer_json)
