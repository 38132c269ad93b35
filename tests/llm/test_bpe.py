import base64
import hashlib
import os
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings

from roadtally.llm import bpe, queries
from roadtally.llm.tables import load
from tests.helpers import explain_plan
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    text_strategy,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rank_lines() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE).read_bytes()


@pytest.fixture(scope="module")
def plain(rank_lines) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_lines.splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def cutting_everywhere(rank_lines):
    return bpe._Codec(rank_lines, chunk_chars=1)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=2000, deadline=None)
@given(
    text_strategy(*" \n\t\r\x1c\x85\xa0　'slé中。の1.,😀", "  ", "\n\n", "'ll", "the")
)
def test_chunking_at_safe_boundaries_preserves_tokens(plain, cutting_everywhere, text):
    assert cutting_everywhere.encode(text) == pack_token_ids(
        plain.encode_ordinary(text)
    )


def test_query_matches_unchunked_tiktoken_encoding(spark, corpus_dir, plain):
    result = collect_by_doc_id(queries.bpe_round_trip(spark, corpus_dir))
    texts = load(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    assert len(result) == len(texts)
    for doc_id, text in texts:
        ids = plain.encode_ordinary(text)
        digests = (
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        assert result[doc_id] == (doc_id, len(ids), *digests)


def test_edge_case_and_very_long_texts_round_trip(spark):
    long_texts = [generate_text(1, 100_000), " " * 2_000_000 + "x", "a" * 200_000]
    texts = [None, "", "<|endoftext|>", "\x00😀", *long_texts, "twice", "twice"]
    tokenizer = bpe.Tokenizer(spark)
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids", "ranks"
    )
    encoded_df = bpe.encode_documents(docs_df, tokenizer)
    rows = encoded_df.select(
        "n_tokens", "decoded", tokenizer.decode(tokenizer.encode("text")).alias("back")
    ).collect()
    assert (
        [row.decoded for row in rows]
        == [row.back for row in rows]
        == [(text or "").encode() for text in texts]
    )
    assert [row.n_tokens for row in rows[:2]] == [0, 0] and rows[2].n_tokens > 1
    assert_columns_preserved(encoded_df, "ranks")
    assert bpe.encode_documents(documents(spark, []), tokenizer).collect() == []


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(spark, plain):
    partial_utf8_ids = pack_token_ids([plain.encode_single_token(b"\xf0")])
    ids_df = spark.createDataFrame(
        [(partial_utf8_ids,), (pack_token_ids([10**6]),), (b"abc",), (None,)],
        "ids binary",
    )
    assert [
        row[0] for row in ids_df.select(bpe.Tokenizer(spark).decode("ids")).collect()
    ] == [b"\xf0", None, None, b""]


def test_each_text_is_encoded_once(spark, corpus_dir):
    assert (
        explain_plan(queries.bpe_round_trip(spark, corpus_dir)).count("per_value(") == 1
    )
