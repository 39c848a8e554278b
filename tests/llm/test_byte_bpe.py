"""Byte-level BPE against the tiktoken library, and read back."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from podium.llm import jobs
from podium.llm.byte_bpe import (character_classes, decode_tokens, encode_texts, load_vocabulary, merge_pairs,
                                 piece_starts)
from podium.llm.text_arrays import flat_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Invented strings whose mixtures meet every rule for the borders of pieces.
SNIPPETS = ["'", "s", "t", "re", "ve", "ll", "l", "d", "m", " ", "  ", "\n", "　", "é", "日", "1", "½", "٣",
            "!", "?", "\0", "😀", "R", "\t", "\x1c", "<|endoftext|>", "the", "́", "\U000105c0"]


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    return tiktoken.Encoding("expected", pat_str=PATTERN, mergeable_ranks=load_vocabulary(ranks_file).ranks,
                             special_tokens={})


def _texts():
    draw = random.Random(7)
    return ["".join(draw.choice(SNIPPETS) for _ in range(draw.randrange(30))) for _ in range(4_000)]


def test_ids_match_the_library_and_decode(spark, tmp_path, ranks_file, library):
    texts = _texts() + [None, "", "same", "same", "It's " * 100_000, " " * 200_000 + "end"]
    rows = [(2 ** 60 + at if at else None, text, "x") for at, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        expected.append((doc_id or 0, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    found = jobs.token_round_trip(spark, str(tmp_path)).collect()
    assert sorted((row[0] or 0, *row[1:]) for row in found) == sorted(expected)


def test_token_starts_find_spans_in_the_text(spark, ranks_file):
    text = "Zürich's 日本語 café,  twice"
    encoded = encode_texts(spark.createDataFrame([(1, text)], "doc_id int, text string"), ranks_file)
    row = decode_tokens(encoded, ranks_file).first()
    assert row["decoded"].decode() == text
    tail = encoded.selectExpr("doc_id", "slice(ids, 4, 100) AS ids")
    assert decode_tokens(tail, ranks_file).first()["decoded"] == text.encode()[row["starts"][3]:]


def test_no_rows(spark, ranks_file):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(empty, ranks_file), ranks_file).count() == 0


def test_chunks_do_not_change_pieces():
    import pyarrow as pa
    data, offsets = flat_texts(pa.array(_texts()[:400]))
    whole = piece_starts(data, offsets, character_classes())
    for chunk in (1, 7, 1_000):
        assert piece_starts(data, offsets, character_classes(), chunk).tolist() == whole.tolist()


def test_merging_together_matches_merging_alone(ranks_file, library):
    vocabulary, draw = load_vocabulary(ranks_file), random.Random(2)
    pieces = [bytes(draw.choice(b"ab the\n\xc3\xa9") for _ in range(draw.randrange(2, 60))) for _ in range(2_000)]
    pieces = [piece for piece in pieces if piece not in vocabulary.ranks]
    alone = [merge_pairs(piece, vocabulary.ranks) for piece in pieces]
    assert vocabulary.merge_together(pieces) == alone
