"""Finds leaked credentials: candidate strings, judged by a random forest trained on labelled findings."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agelens.llm.words import extended, slices, texts
from agelens.session import cut_lineage, new_dir

SAMPLE = 20_000  # different labelled findings that a fit reads at most, half of them for each label
TREES, DEPTH = 40, 6

# A candidate is a run of at least 16 letters, digits and key symbols with a digit in it. "=" only pads its end, so that
# in API_KEY=... the name is no part of the value.
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_\-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=\-]))?")
# What is assigned to a credential's name is a candidate too if it is shorter or has no digit. A bare "key" is no such
# name, as any table has keys.
_NAMED = (rb"""(?i:(?:(?P<password>password|passwd|passphrase|pwd)|secret|token|credential|(?:api|access|auth|private|secret)[_\-]?key)"""
          rb"""[_\-]?[0-9]*["'`\\\]]*[ \t]*(?:=>|:=|==?|:)[ \t]*|\bbearer[ \t]+)""")
_OPERATOR = re.compile(rb"(?:=[=>]?|:=?|b(?i:earer)[ \t]|B(?i:earer)[ \t])[ \t]*")  # found first, as names are slow to search for
_NAME_UP_TO = re.compile(_NAMED + rb"\Z")
_VALUE = re.compile(rb"""(?:\\?(?P<quote>["'`])(?P<quoted>[^\s"'`\\]{4,})\\?(?P=quote)|(?P<plain>(?:[^\s"'`\\,;&<>(){}\[\]]|&(?![\w.\-]*=)){4,}+)(?![(\[{<]))""")
_NAME_BEFORE = re.compile(_NAMED + rb"""\\?["'`]?\Z""")
_SCHEME_BEFORE = re.compile(rb"""(?i:\bbearer|\bauthorization["'`\\]*\s*[:=]\s*["'`\\]*[a-z]+)\Z""")
# Values that stand for another one: variables, templates, masks, paths, and words for types or for nothing.
_STAND_IN = re.compile(rb"(?i:\$[{(a-z_]|[<{/]|%[s({]|\*{3}|(?:none|null|nil|true|false|undefined|required|optional|string|str|bytes)\Z)")
_WORD_ENDS_LINE = re.compile(rb"[ \t]*(?:[\r\n]|\Z)")
_AROUND = 40  # bytes read on either side of a candidate
_PART = re.compile(rb"[a-z]+")
_NEAR = re.compile(rb"(?<![a-z0-9.@])[a-z]+[0-9]*(?![a-z0-9@]|\.[a-z0-9])")  # words, but not parts of addresses

# Words that stand next to real credentials, words that mark samples, and frequent English word parts.
CREDENTIAL_WORDS = frozenset(b"api apikey auth authorization bearer credential key passwd password private pwd secret token".split())
SAMPLE_WORDS = frozenset(b"checksum commit demo digest dummy example fake fixture hash md5 mock placeholder sample sha sha1 "
                         b"sha256 test uuid".split())
DICTIONARY = re.compile(rb"(?:tion|ing|the|and|ent|ion|her|for|tha|ter|hat|ate|all|eth|hes|ver|his|oft|ith|fth|sth|oth|res|ont)")

FEATURES = ("length", "digit_share", "upper_share", "class_changes", "surprise", "dictionary_share", "hexadecimal",
            "quoted", "assigned", "credential_word_near", "sample_word_near", "sample_path", "password")


def describe(candidate: bytes, before: bytes, after: bytes, path: str) -> list[float]:
    """The forest's features of one candidate, in the order of FEATURES."""
    kinds = ["d" if 48 <= c < 58 else "u" if 65 <= c < 91 else "l" if 97 <= c < 123 else "s" for c in candidate]
    n = len(candidate)
    pairs = Counter(zip(candidate, candidate[1:], strict=False))
    surprise = -sum(k / (n - 1) * math.log2(k / (n - 1)) for k in pairs.values()) / math.log2(n)
    near = set(_NEAR.findall((before + b" " + after).lower()))
    lead = before.rstrip(b" \t\\\"'`")
    named = _NAME_BEFORE.search(before)
    return [float(n), kinds.count("d") / n, kinds.count("u") / n, sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
            surprise, sum(map(len, DICTIONARY.findall(candidate.lower()))) / n,
            float(not candidate.lower().strip(b"0123456789abcdef")), float(before[-1:] in b"\"'`" and before != b""),
            float(lead.endswith((b"=", b":", b"=>")) or bool(_SCHEME_BEFORE.search(lead))),
            float(bool(near & CREDENTIAL_WORDS or named)), float(bool(near & SAMPLE_WORDS)),
            float(bool(set(_PART.findall(path.lower().encode())) & SAMPLE_WORDS)), float(bool(named and named["password"]))]


def candidates(text: bytes) -> list[tuple[int, int]]:
    """Byte spans of all strings in a text that could be credentials, in order and without overlaps. None has a space in it."""
    found = []
    for operator in _OPERATOR.finditer(text):
        at = operator.end()
        m = _NAME_UP_TO.search(text, max(0, operator.start() - _AROUND), at) and _VALUE.match(text, at)
        if not m:
            continue
        start, end = m.span("quoted" if m["quoted"] else "plain")
        if m["plain"]:
            end = start + len(m["plain"].rstrip(b"."))
        value = text[start:end]
        # Without quotes, a plain word within a line is prose, and another credential's name is a variable.
        prose = m["plain"] and (value.isalpha() and text[start - 1: start] != b"=" and not _WORD_ENDS_LINE.match(text, end)
                                or _NAME_BEFORE.search(value + b"="))
        if len(value) >= 4 and not prose and not _STAND_IN.match(value):
            found.append((start, end))
    runs = [m.span() for m in _CANDIDATE.finditer(text) if re.search(rb"\d", m[0])]
    if not found:
        return runs
    out, last = [], 0
    for start, end in sorted(found + runs, key=lambda span: (span[0], -span[1])):
        if start >= last:
            out.append((start, end))
            last = end
    return out


def _described(text: bytes, path: str | None) -> list[tuple[int, int, list[float]]]:
    return [(a, b, describe(text[a:b], text[max(0, a - _AROUND): a], text[b: b + _AROUND], path or "")) for a, b in candidates(text)]


def describe_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: `doc_id`, `start` and `end` in UTF-8 bytes, and `features`.

    `docs` has `doc_id`, `text` and `source`, which serves as the path. Null texts have no candidates.
    """
    def find(batches):
        for batch in slices(batches):
            found = [(d, *x) for d, t, p in zip(batch.column("doc_id").to_pylist(), texts(batch), batch.column("source").to_pylist(),
                                                strict=True) for x in _described(t, p)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], batch.column("doc_id").type), pa.array([x[1] for x in found], pa.int64()),
                 pa.array([x[2] for x in found], pa.int64()), pa.array([x[3] for x in found], pa.list_(pa.float64()))],
                names=["doc_id", "start", "end", "features"])

    own = docs.select("doc_id", "text", F.col("source").cast("string").alias("source"))
    return own.mapInArrow(find, extended(own.select("doc_id"), "start bigint, end bigint, features array<double>"))


def label_by_rule(found: DataFrame) -> DataFrame:
    """First labels where nobody has reviewed findings yet.

    A finding is a credential if it is assigned to something and stands next to
    a credential word, but not in a sample. Unless it is a password, which people
    choose, it must also be varied enough to be random.
    """
    f = {name: F.element_at("features", k + 1) for k, name in enumerate(FEATURES)}
    random_enough = ((f["surprise"] > 0.7) & (f["dictionary_share"] < 0.2) & (f["digit_share"] < 0.95)
                     & ((f["length"] >= 16) | (f["length"] >= 8) & (f["digit_share"] > 0)))
    real = ((random_enough | (f["password"] == 1)) & (f["assigned"] == 1)
            & (f["credential_word_near"] == 1) & (f["sample_word_near"] == 0) & (f["sample_path"] == 0))
    return found.withColumn("is_secret", real.cast("double"))


class Forest:
    """The trained trees as arrays, to judge candidates where their text is read."""

    def __init__(self, nodes: dict[int, dict[int, tuple]]):
        self.trees = []
        for tree in nodes.values():
            table = [tree[k] for k in range(len(tree))]
            self.trees.append(tuple(np.array(column) for column in zip(*table, strict=True)))

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """The mean share of credentials in the leaves that each row reaches."""
        total = np.zeros(len(rows))
        for left, right, feature, cut, share in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := left[at] >= 0).any():
                x = rows[np.arange(len(rows)), np.maximum(feature[at], 0)]
                at = np.where(inner, np.where(x <= cut[at], left[at], right[at]), at)
            total += share[at]
        return total / max(len(self.trees), 1)


def made_up_findings(n: int = 2000, seed: int = 7) -> list[list[float]]:
    """Features of candidates in made-up lines: every form of assignment, with credentials of every kind and with harmless values.

    A corpus may hold some forms once and others a thousand times; these lines
    teach a forest the rare ones too.
    """
    pick = random.Random(seed)
    some = lambda letters, low, high: "".join(pick.choices(letters, k=pick.randint(low, high)))
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    keys = [lambda: some("0123456789abcdef", 24, 64), lambda: some(lower + lower.upper() + digits, 12, 64),
            lambda: some(lower + lower.upper() + digits + "+/", 24, 60) + "=="]
    chosen = [lambda: some(lower, 6, 20), lambda: some(lower, 4, 9) + some(digits, 1, 4), lambda: some(lower + lower.upper() + digits + "!#-_.", 8, 20)]
    harmless = [lambda: "-".join(some(lower, 3, 9) for _ in range(4)) + "-" + some(digits, 1, 4), lambda: some(digits, 16, 20)]
    forms = ['{} = "{}"', "{}: '{}'", "{}={}", "{}: {}", '"{}": "{}"', "https://host/?{}={}&page=2"]
    found: list[list[float]] = []
    while len(found) < n:
        password = pick.random() < 0.4
        name = pick.choice(["password", "db_password", "PASSWD", "pwd"] if password else ["token", "API_KEY", "client_secret", "apiKey", "secret_key"])
        value = pick.choice(chosen + keys if password else keys)()
        line = pick.choice(forms).format(name, value)
        kind = pick.randrange(10)
        if kind == 0:
            line = f"Authorization: Bearer {value}"
        elif kind == 1:
            line = f"{pick.choice(['example', 'dummy', 'test'])} {line}"
        elif kind == 2:
            line = pick.choice(forms).format(pick.choice(["name", "order", "sha256", "id", "version"]), pick.choice(keys + harmless)())
        elif kind == 3:
            line = f"the {name} and {pick.choice(keys + harmless)()} of it"
        elif kind == 4:
            line = pick.choice(forms).format("token", pick.choice(harmless)())
        found += [x[2] for x in _described(f"{some(lower, 2, 9)} {line}\n".encode(), None)]
    return found[:n]


def train(labelled: DataFrame, sample: int = SAMPLE, seed: int = 7, more: DataFrame | None = None) -> Forest:
    """Fits the forest on labelled findings (`features`, `is_secret` 0 or 1).

    Findings with equal features count once, with the label that most of them
    have. Reads at most `sample` of these, those with the smallest hash: half are
    credentials and half are not, and what one label leaves free goes to the
    other. All rows of the small table `more` are read too. With no finding in
    `labelled`, the forest has no trees and judges nothing to be a credential.
    """
    spark = labelled.sparkSession
    distinct = cut_lineage(labelled.dropna(subset=["features", "is_secret"]).groupBy("features").agg(
        (F.avg("is_secret") >= 0.5).cast("double").alias("is_secret")))
    secrets, others = (distinct.filter(F.col("is_secret") == label).orderBy(F.xxhash64("features")).limit(sample).toPandas() for label in (1, 0))
    n_secrets = max(sample // 2, sample - len(others))
    rows = pd.concat([secrets[:n_secrets], others[:sample - min(n_secrets, len(secrets))]])
    if rows.empty:
        return Forest({})
    if more is not None:
        rows = pd.concat([rows, more.select("features", "is_secret").toPandas()])
    # Depending on the session, pandas holds the features as lists or as arrays of its own numbers.
    rows = spark.createDataFrame([([float(v) for v in x], float(y)) for x, y in zip(rows.features, rows.is_secret, strict=True)],
                                 "features array<double>, label double").select(array_to_vector("features").alias("features"), "label")
    where = new_dir(spark, "secret-forest")
    RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(rows).write().save(where)
    nodes: dict[int, dict[int, tuple]] = {}
    for tree, node in spark.read.parquet(f"{where}/data").select("treeID", "nodeData").collect():
        stats = list(node.impurityStats)
        nodes.setdefault(tree, {})[node.id] = (node.leftChild, node.rightChild, node.split.featureIndex,
                                               (node.split.leftCategoriesOrThreshold or [0.0])[0], sum(stats[1:]) / (sum(stats) or 1))
    return Forest(nodes)


def _spans(rows: list[tuple[bytes, str | None]], forest: Forest, least: float) -> list[list[tuple[int, int, float]]]:
    found = [_described(text, path) for text, path in rows]
    flat = [x[2] for doc in found for x in doc]
    chance = iter(forest.chance(np.array(flat, float)).tolist() if flat else [])
    return [[(a, b, p) for (a, b, _), p in zip(doc, [next(chance) for _ in doc], strict=True) if p >= least] for doc in found]


def find_secrets(docs: DataFrame, forest: Forest, least: float = 0.5) -> DataFrame:
    """One row per credential: `doc_id`, `start`, `end` (UTF-8 bytes), `secret` and its `probability`."""
    sent = docs.sparkSession.sparkContext.broadcast(forest)
    own = docs.select("doc_id", "text", F.col("source").cast("string").alias("source"))

    def find(batches):
        for batch in slices(batches):
            data = texts(batch)
            spans = _spans(list(zip(data, batch.column("source").to_pylist(), strict=True)), sent.value, least)
            found = [(d, a, b, t[a:b].decode(), p) for d, t, doc in zip(batch.column("doc_id").to_pylist(), data, spans, strict=True)
                     for a, b, p in doc]
            kinds = [batch.column("doc_id").type, pa.int64(), pa.int64(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)],
                                             names=["doc_id", "start", "end", "secret", "probability"])

    return own.mapInArrow(find, extended(own.select("doc_id"), "start bigint, end bigint, secret string, probability double"))


def redact_secrets(docs: DataFrame, forest: Forest, least: float = 0.5, put: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with `put` in place of every credential in `text`. Null texts stay null."""
    sent = docs.sparkSession.sparkContext.broadcast(forest)

    def redact(batches):
        for batch in slices(batches):
            data = batch.column("text").cast(pa.binary()).to_pylist()
            spans = _spans([(t or b"", None if p is None else str(p)) for t, p in zip(data, batch.column("source").to_pylist(), strict=True)],
                           sent.value, least)
            for k, doc in enumerate(spans):
                for a, b, _ in reversed(doc):
                    data[k] = data[k][:a] + put.encode() + data[k][b:]
            text = pa.array(data, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([text if name == "text" else batch.column(name) for name in batch.schema.names],
                                             names=batch.schema.names)

    return docs.mapInArrow(redact, docs.schema)


def forest_from_documents(docs: DataFrame) -> Forest:
    """A forest trained on rule-labelled candidates of the documents themselves and of made-up lines."""
    made_up = docs.sparkSession.createDataFrame([(x,) for x in made_up_findings()], "features array<double>")
    return train(label_by_rule(describe_candidates(docs)), more=label_by_rule(made_up))
