"""Exact byte-pair encoding by one last token per prefix, and decoding."""

from __future__ import annotations

import functools
import json
import unicodedata

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from agelens.llm.bpe import Remembered, merge_table
from agelens.llm.words import extended, slices


_RUN = regex.compile(r"\P{White_Space}+")
# str.split() takes these for white space, Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordCodec:
    """Encodes texts with a vocabulary that lower-cases, splits into words and marks word ends.

    For every prefix of a word, exactly one token can be the last one of its
    encoding: a vocabulary token that ends there (found by an automaton over all
    tokens) and that fits the last token of the prefix before it. Following the
    last tokens back from the word's end gives the ids.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.table = merge_table(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = self.table.names | {i: name for name, i in self.special.items()}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self._pieces = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._ends = ahocorasick.Automaton()
        for symbols, i in self.table.tokens.items():
            self._ends.add_word(symbols, (i, len(symbols)))
        self._ends.make_automaton()
        self._words = Remembered(self._word)
        self._runs = Remembered(self._run)

    def forget(self) -> None:
        """Gives back the memory of what was remembered, so that a worker's next task has it."""
        for known in (self._words, self._runs, self.table.fits):
            known.forget()

    def _word(self, word: str) -> tuple[str, str]:
        ids = self.encode_word(word)
        return " ".join(map(str, ids)), " ".join(map(self.names.__getitem__, ids))

    def _run(self, run: str) -> tuple[str, str]:
        """Words never reach across white space, so whole runs between it are worth remembering."""
        found = [self._words[word] for word in self._pieces.findall(run)]
        return " ".join([ids for ids, _ in found]), " ".join([names for _, names in found])

    def encode_word(self, word: str) -> list[int]:
        symbols, fits = self.table.word_symbols(word), self.table.fits
        last = [-1] * len(symbols)
        sizes = last[:]
        for end, (token, size) in self._ends.iter(symbols):
            if last[end] < 0 and (size > end or ((before := last[end - size]) >= 0 and fits[before << 20 | token])):
                last[end], sizes[end] = token, size
        ids, end = [], len(symbols) - 1
        while end >= 0:
            ids.append(last[end])
            end -= sizes[end]
        return ids[::-1]

    def _normal(self, text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        # Each letter is lowered by itself: a capital sigma never becomes a final one.
        return text.replace("Σ", "σ").lower()

    def encode(self, text: str) -> tuple[str, str]:
        """The ids of a text as decimals, and its decoded text; both joined by one space."""
        parts = self._special.split(text) if "<|" in text and self._special else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append((str(self.special[part]), part))
            else:
                part = self._normal(part)
                runs = _RUN.findall(part) if any(c in part for c in _SEPARATORS) else part.split()
                found += map(self._runs.__getitem__, runs)
        return " ".join([ids for ids, _ in found]), " ".join([text for _, text in found])

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's names of the ids, joined by one space, as this vocabulary defines no other decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def word_codec(tokenizer_json: str) -> WordCodec:
    return WordCodec(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds `token_ids` (decimals joined by one space) and `decoded` to every row.

    A null or empty text has no tokens and gives two empty strings. Other
    columns stay as they are; earlier columns with the two new names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.drop("token_ids", "decoded")
    schema = extended(kept, "token_ids string, decoded string")

    def encode(batches):
        codec = word_codec(spec.value)
        for batch in slices(batches):
            done = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in done], pa.string()), pa.array([x for _, x in done], pa.string())],
                names=[*batch.schema.names, "token_ids", "decoded"])
        codec.forget()

    return kept.mapInArrow(encode, schema)
