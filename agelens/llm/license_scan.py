"""Finds licence notices by template markup compiled into token automata."""

from __future__ import annotations

import functools
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from agelens.llm.words import extended, texts, words

# Phrases that name a licence whatever stands around them.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Notices in template markup. Text between <<beginOptional>> and <<endOptional>> may be missing;
# <<var;0-5>> stands for 0 to 5 words of any kind. All other words must stand as written.
TEMPLATES = {
    "apache-2.0": 'Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License")<<endOptional>>',
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "cc-by-4.0": "Licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> "
                 "CC BY <<beginOptional>>License<<endOptional>> 4.0",
    "cc-by-nc-4.0": "Licensed under <<beginOptional>>a<<endOptional>> CC BY-NC <<beginOptional>>License<<endOptional>> 4.0",
    "gpl-3.0": "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License<<beginOptional>> "
               "as published by the Free Software Foundation<<endOptional>>, <<beginOptional>>either<<endOptional>> version 3",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "mit": "Released under the <<beginOptional>>terms of the<<endOptional>> MIT License",
    "mit-text": 'Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;1-8>> '
                '<<beginOptional>>(the "Software")<<endOptional>>, to deal in the Software without restriction',
    "reserved": "Copyright <<beginOptional>>(c)<<endOptional>> <<var;1-8>> All rights reserved",
}

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;(\d+)-(\d+))>>")


class TokenAutomaton:
    """One automaton for many templates; it reads words and accepts where a template ends.

    `steps[state]` has the next states by word, with None for any word; `ends`
    has the labels that a state accepts.
    """

    def __init__(self, templates: dict[str, str] | list[tuple[str, str]]):
        self.steps: list[dict[bytes | None, set[int]]] = [{}]
        self.ends: dict[int, set[str]] = {}
        for label, template in dict(templates).items() if isinstance(templates, dict) else templates:
            self._add(label, template)
        if None in self.steps[0]:
            raise ValueError("a template must begin with a word")
        self.starts = frozenset(self.steps[0])

    def _step(self, states: set[int], word: bytes | None) -> set[int]:
        new = len(self.steps)
        self.steps.append({})
        for state in states:
            self.steps[state].setdefault(word, set()).add(new)
        return {new}

    def _add(self, label: str, template: str) -> None:
        states, skipped, at = {0}, [], 0
        for mark in [*_MARKUP.finditer(template), None]:
            for word in words(template[at: mark.start() if mark else None].encode()):
                states = self._step(states, word)
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "beginOptional":
                skipped.append(set(states))
            elif mark[1] == "endOptional":
                states |= skipped.pop()
            else:
                reached = set(states) if mark[2] == "0" else set()
                for n in range(1, int(mark[3]) + 1):
                    states = self._step(states, None)
                    if n >= int(mark[2]):
                        reached |= states
                states = reached
        if skipped or 0 in states:
            raise ValueError(f"template {label!r} has an open optional part or no mandatory word")
        for state in states:
            self.ends.setdefault(state, set()).add(label)

    def matches(self, row: list[bytes]) -> list[tuple[str, int, int]]:
        """Every place where a template matches: label, first word and the word after its longest match."""
        found = {}
        for start in [k for k, word in enumerate(row) if word in self.starts]:
            states, at = {0}, start
            while states and at < len(row):
                states = {to for s in states for word in (row[at], None) for to in self.steps[s].get(word, ())}
                at += 1
                for state in states:
                    for label in self.ends.get(state, ()):
                        found[start, label] = at
        return [(label, start, end) for (start, label), end in sorted(found.items())]


@functools.lru_cache(maxsize=8)
def _automaton(templates: tuple[tuple[str, str], ...]) -> TokenAutomaton:
    return TokenAutomaton(list(templates))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  key: str = "doc_id") -> DataFrame:
    """One row per document: `key`, `n_words` and `matches` (label, whether a bare phrase, first word, end).

    Words count from 0 over the whole text; `end` is the word after the match.
    Matches may overlap and are listed from front to back. A null or empty text
    has no words and no matches.
    """
    rules = tuple([(f"phrase:{k}", v) for k, v in phrases.items()] + [(f"notice:{k}", v) for k, v in templates.items()])
    match = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())])
    schema = extended(docs.select(key), "n_words bigint, matches array<struct<label: string, phrase: boolean, "
                                        "start: bigint, end: bigint>>")

    def scan(batches):
        automaton = _automaton(rules)
        for batch in batches:
            counts, found = [], []
            for text in texts(batch):
                row = words(text)
                counts.append(len(row))
                found.append([] if automaton.starts.isdisjoint(row) else [
                    {"label": label.partition(":")[2], "phrase": label.startswith("phrase:"), "start": start, "end": end}
                    for label, start, end in automaton.matches(row)])
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(counts, pa.int64()), pa.array(found, pa.list_(match))],
                                             names=[key, "n_words", "matches"])

    return docs.select(key, "text").mapInArrow(scan, schema)
