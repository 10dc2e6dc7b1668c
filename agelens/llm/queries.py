"""One job per text operator: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agelens.llm import (
    bpe_codec, chat_format, decontaminate, hard_negatives, html_extract, license_scan, ngram_join, prefix_trie, quality, secret_scan,
    token_counts, topk_search, warc)
from agelens.llm.words import extended
from agelens.session import new_dir

TOKEN_LIMIT = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document, with the share of its words that they cover."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"))
    labels = lambda rows: F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda m: m["label"]))), ",")
    base = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(base, lambda m: m["start"])
    # Matches are in order of their start: count each covered word once.
    covered = F.aggregate("matches", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")), lambda a, m: F.struct(
        (a["n"] + F.greatest(m["end"] - F.greatest(m["start"], a["to"]), F.lit(0))).alias("n"), F.greatest(a["to"], m["end"]).alias("to")),
        lambda a: a["n"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        (covered / F.greatest("n_words", F.lit(1))).alias("score"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates, its copies and its links."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of conversations (`conv_id`, `turn`, `role`, `text`) and their loss masks, read back from the formatted strings."""
    written = chat_format.format_branches(chat_format.turns_as_tree(rows))

    def digest(batches):
        for batch in batches:
            out = []
            for text, spans in zip(*(batch.column(c).to_pylist() for c in ("formatted", "loss_spans")), strict=True):
                turns = chat_format.read_turns(text)
                loss = "".join(chat_format.unescape(text[s["start"]: s["end"]]) for s in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(),
                            len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch.column("tree_id"), *(pa.array([x[k] for x in out], t) for k, t in enumerate(kinds))],
                                             names=["conv_id", *names])

    ids = written.select(F.col("tree_id").alias("conv_id"))
    return written.mapInArrow(digest, extended(ids, "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                                                    "formatted_chars bigint"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, the chance of each grade, and whether to keep it."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, quality.grades_from_labels(_table(spark, folder, "labels")))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", "expected_grade", F.element_at("tail", 1).alias("p_one_fault_at_most"), F.element_at("tail", 2).alias("p_faultless"),
                         quality.good_enough().alias("keep"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential found in the documents, with its place and probability."""
    docs = _table(spark, folder, "documents")
    return secret_scan.find_secrets(docs, secret_scan.forest_from_documents(docs))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = topk_search.whole_components(_table(spark, folder, "embeddings"))
    return topk_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and which items."""
    found = decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hits = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    done = bpe_codec.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizer("word_bpe_49k.json"))
    tokens = F.when(F.col("token_ids") == "", 0).otherwise(F.size(F.split("token_ids", " ")))
    return done.select("doc_id", tokens.cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    done = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"))
    return done.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
                       (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    done = html_extract.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return done.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives of all pages hold when read back: each page's payload size and digest, and the page it repeats."""
    files = warc.write_warc(_table(spark, folder, "pages"), new_dir(spark, "warc"))
    page = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return warc.read_warc(files, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of conversations, with how many share it and how many words that saves."""
    return prefix_trie.prefix_trie(turns, conversations).withColumnRenamed("ends", "ends_sha256")


def mined_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth vector of `vec_id`, `label` and `embedding`."""
    return hard_negatives.hard_negatives(hard_negatives.labelled_vectors(rows), F.col("vec_id") % 50 == 0)
