"""Byte-pair encoding and token counts against the tokenizers library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from agelens.llm import queries
from agelens.llm.bpe import Remembered
from agelens.llm.bpe_codec import encode_texts, word_codec
from agelens.llm.token_counts import count_tokens, piece_starts, token_counter


def _load(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return path, library


def _odd_texts():
    """Made-up texts of letters, marks, white space and control strings that tokenizers treat in special ways."""
    pick = random.Random(3)
    parts = [*"abcdeinrt' \n\t-=.<|>SΣİßé中ǅ\x85 \x1c012½Ⅷ\U0001F600", "é", "<|endoftext|>", "<|startoftext|>",
             "'s", "'re", "'ll ", "    ", "don't", "aaaa", "\r\n"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 50))) for _ in range(3000)]
    return ["", *texts, "a" * 4000, " " * 4000, "-" * 3000 + "x", "ha" * 900]


def test_encoding_and_decoding_equal_the_library():
    path, library = _load("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        codec = word_codec(f.read())
    for text in _odd_texts():
        want = library.encode(text, add_special_tokens=False).ids
        ids, decoded = codec.encode(text)
        assert ids == " ".join(map(str, want)), text[:80]
        assert decoded == codec.decode(want) == library.decode(want, skip_special_tokens=False)


def test_token_counts_equal_the_library():
    path, library = _load("byte_bpe_50k.json")
    texts = _odd_texts()
    with open(path, encoding="utf-8") as f:
        got = token_counter(f.read()).count(texts)
    assert got == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_pieces_do_not_depend_on_where_chunks_end():
    text = "it's  a\ttest of 12 pieces, isn't it?  \n " * 40
    alone = piece_starts([text])[0].tolist()
    assert [s.tolist() for s in piece_starts(["x" * 101, text, "", text])][1::2] == [alone, alone]


def test_rows_keep_their_columns_and_nulls_are_empty(spark):
    rows = spark.createDataFrame([(1, None, 7), (1, "", 7), (2, "Hello hello", None)], "doc_id long, text string, n_tokens long")
    got = encode_texts(rows, _load("word_bpe_49k.json")[0]).orderBy("doc_id", "token_ids").collect()
    assert [r.token_ids == "" for r in got] == [True, True, False] and got[2].decoded == "hello</w> hello</w>"
    counts = count_tokens(rows, _load("byte_bpe_50k.json")[0])
    assert counts.columns == ["doc_id", "text", "n_tokens"]
    assert sorted(r.n_tokens for r in counts.collect()) == [0, 0, 2]
    assert count_tokens(rows.limit(0), _load("byte_bpe_50k.json")[0]).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_whole_tables(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    library = _load("word_bpe_49k.json")[1]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in queries.encoded_documents(spark, folder).collect():
        ids = library.encode(docs[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    library = _load("byte_bpe_50k.json")[1]
    counts = queries.document_token_counts(spark, folder).collect()
    assert len(counts) == len(docs)
    for row in counts:
        n = len(library.encode(docs[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(docs[row.doc_id].encode()), n, n > 1024)


def test_remembered_words_stay_within_their_room():
    """Long runs without spaces, as in Chinese, are computed anew; short ones take the place of those not asked for."""
    known = Remembered(len, room=1 << 20)
    for k in range(20_000):
        assert known[f"{k}" * 3] == len(f"{k}" * 3) and known["\u4e2d" * (k % 900)] == k % 900
    assert sum(known.ENTRY + known.LETTER * len(word) for part in (known, known._older) for word in part) <= 1 << 20
    known.forget()
    assert not known and not known._older and known["word"] == 4
