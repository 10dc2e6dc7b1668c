"""Token counts of texts by finite-state machines whose chunk maps compose."""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from agelens.llm.bpe import Remembered, merge_table
from agelens.llm.words import extended

# Kinds of characters, as the splitter reads them. Spaces look one character ahead.
LETTER, NUMBER, OTHER, SHORT, LONG, INNER_SPACE, JOINED_SPACE, LONE_SPACE, END = range(9)
# States: nothing open, a run of letters, numbers, others or white space, a space that the
# next run takes, and one or two characters left of a contraction.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)
STATES = 8
LANE = 256  # characters per chunk
BLOCK = 4_000_000  # characters that one scan takes at a time, or one text if that is longer
ARCS_KEPT = 1_000_000  # transitions that a Python worker remembers; more only cost time


def splitter_table() -> tuple[np.ndarray, np.ndarray]:
    """For each kind and state: the next state, and whether a new piece starts at this character."""
    fresh = [IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_LEFT, TWO_LEFT, IN_SPACES, AFTER_SPACE, FRESH, FRESH]
    step = np.tile(np.array(fresh, np.uint8)[:, None], (1, STATES))
    starts = np.ones((9, STATES), bool)

    def goes_on(kinds, state, to):
        for kind in kinds:
            step[kind, state], starts[kind, state] = to, False

    goes_on([LETTER], IN_LETTERS, IN_LETTERS)
    goes_on([NUMBER], IN_NUMBERS, IN_NUMBERS)
    goes_on([OTHER, SHORT, LONG], IN_OTHERS, IN_OTHERS)
    goes_on([INNER_SPACE], IN_SPACES, IN_SPACES)
    goes_on([LETTER], AFTER_SPACE, IN_LETTERS)
    goes_on([NUMBER], AFTER_SPACE, IN_NUMBERS)
    goes_on([OTHER, SHORT, LONG], AFTER_SPACE, IN_OTHERS)
    goes_on(range(8), ONE_LEFT, FRESH)
    goes_on(range(8), TWO_LEFT, ONE_LEFT)
    step[END, :], starts[END, :] = FRESH, False
    return step, starts


@functools.lru_cache(maxsize=1)
def state_maps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All state maps that texts can have, each known by its number; 0 is the map of the empty text.

    Returns the map after one more character (map x kind), the map of two
    chunks in a row (map x map), and each map's states (map x state).
    """
    step, _ = splitter_table()
    maps = [tuple(range(STATES))]
    numbers = {maps[0]: 0}
    grown = []
    for known in maps:  # grows while it is read
        for kind in range(len(step)):
            new = tuple(int(step[kind, s]) for s in known)
            if new not in numbers:
                numbers[new] = len(maps)
                maps.append(new)
            grown.append(numbers[new])
    both = [[numbers[tuple(b[s] for s in a)] for b in maps] for a in maps]
    return (np.array(grown, np.uint16).reshape(len(maps), -1), np.array(both, np.uint16), np.array(maps, np.uint8))


@functools.lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point, white space as INNER_SPACE."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (INNER_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            kinds[ord(run[0][0]): ord(run[0][-1]) + 1] = kind
    return kinds


def piece_starts(texts: list[str]) -> list[np.ndarray]:
    """Where the pieces start that the vocabulary's splitting rule cuts each text into.

    All texts are laid end to end and cut into chunks. A first pass reads all
    chunks side by side and gives each one's state map: its last state for every
    first state. Composing the maps by a parallel prefix scan tells each chunk's
    real first state, and a second pass from there marks the starts.
    """
    step, starts = splitter_table()
    sizes = np.array([len(t) for t in texts])
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(sizes + 1) - 1
    kinds = _kinds()[codes]
    kinds[ends] = END
    space = kinds == INNER_SPACE
    last = space & ~np.append(space[1:], False) & ~np.append(kinds[1:] == END, True)
    kinds[last] = np.where(codes[last] == 32, JOINED_SPACE, LONE_SPACE)
    quotes = np.flatnonzero((codes == ord("'")) & (kinds != END))
    ahead = np.append(np.where(kinds == END, 0, codes), [0, 0])
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    pairs = [("r", "e"), ("v", "e"), ("l", "l")]
    kinds[quotes[np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in pairs])]] = LONG
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT

    n = len(kinds)
    lanes = -(-n // LANE)
    grid = np.full(lanes * LANE, END, np.uint8)
    grid[:n] = kinds
    grid = np.ascontiguousarray(grid.reshape(lanes, LANE).T)
    grown, both, states = state_maps()
    flat, width = grown.ravel(), grown.shape[1]
    maps = np.zeros(lanes, np.intp)
    for row in grid:
        maps = flat.take(maps * width + row)
    reach = 1
    while reach < lanes:  # maps[i] becomes the map of all chunks up to i
        maps[reach:] = both[maps[:-reach], maps[reach:]]
        reach *= 2
    state = np.append(FRESH, states[maps[:-1], FRESH])
    marks = np.empty((LANE, lanes), bool)
    flat, flat_starts = step.ravel().astype(np.intp), starts.ravel()
    for k, row in enumerate(grid):
        at = row * STATES + state
        flat_starts.take(at, out=marks[k])
        state = flat.take(at)
    found = np.flatnonzero(marks.T.ravel()[:n])
    first = np.append(0, ends[:-1] + 1)
    return [found[a:b] - f for a, b, f in
            zip(np.searchsorted(found, first), np.searchsorted(found, ends), first, strict=True)]


class CountingTransducer:
    """A deterministic machine over the bytes of a piece; the numbers on its transitions add up to its tokens.

    A state lists the places at which a token may have begun that is still being
    read: the text since then, the last token before it, and the number of
    tokens up to there, relative to the newest place. That decides the next last
    token. States and transitions are made when first reached and then reused.
    """

    def __init__(self, tokenizer_json: str):
        self.table = merge_table(tokenizer_json)
        self.unfinished = {t[:k] for t in self.table.tokens for k in range(1, len(t))}
        self._start_afresh()

    def _start_afresh(self):
        self.states = [(("", -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.arcs: dict[int, tuple[int, int]] = {}

    def _arc(self, state: int, symbol: str) -> tuple[int, int]:
        places = [(begun + symbol, before, count) for begun, before, count in self.states[state]]
        for text, before, count in places:
            last = self.table.tokens.get(text)
            if last is not None and (before < 0 or self.table.fits[before << 20 | last]):
                break
        emitted = count + 1
        new = (*((t, b, c - emitted) for t, b, c in places if t in self.unfinished), ("", last, 0))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        arc = self.arcs[state << 8 | ord(symbol)] = (self.numbers[new], emitted)
        return arc

    def count(self, piece: str) -> int:
        if len(self.arcs) > ARCS_KEPT:
            self._start_afresh()
        state = total = 0
        arcs = self.arcs
        for byte in piece.encode("utf-8", "replace"):
            state, emitted = arcs.get(state << 8 | byte) or self._arc(state, chr(byte))
            total += emitted
        return total


class TokenCounter:
    def __init__(self, tokenizer_json: str):
        special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, special)))
        self._pieces = Remembered(CountingTransducer(tokenizer_json).count)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special token's text is one token."""
        totals, parts, owners, size = [0] * len(texts), [], [], 0
        for k, text in enumerate(texts):
            own = self._special.split(text) if "<|" in text else [text]
            totals[k] += len(own) - 1
            parts += own
            owners += [k] * len(own)
            size += len(text) + 1
            if size >= BLOCK or k == len(texts) - 1:
                known = self._pieces.__getitem__
                for owner, part, starts in zip(owners, parts, piece_starts(parts), strict=True):
                    at = [*starts.tolist(), len(part)]
                    totals[owner] += sum(map(known, map(part.__getitem__, map(slice, at, at[1:]))))
                parts, owners, size = [], [], 0
        return totals


@functools.lru_cache(maxsize=2)
def token_counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds `n_tokens` to every row; a null or empty text has none. An earlier column of that name is replaced."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.drop("n_tokens")

    def count(batches):
        counter = token_counter(spec.value)
        for batch in batches:
            done = counter.count([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(done, pa.int64())],
                                             names=[*batch.schema.names, "n_tokens"])

    return kept.mapInArrow(count, extended(kept, "n_tokens bigint"))
