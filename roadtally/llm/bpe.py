"""Byte-level BPE with tiktoken and a local rank file: encode texts to token ids and decode ids to raw bytes."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from roadtally.llm.batches import map_values, decode_strings

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern used to train the public 50k rank files. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 1 << 15
TOKEN_ID = np.dtype("<u4")

# Unicode whitespace, which is what \s matches in SPLIT_PATTERN. Python's \s matches four extra characters.
_SPACE = r"[^\S\x1c-\x1f]"
_NOT_SPACE = r"[\S\x1c-\x1f]"

# Positions where a SPLIT_PATTERN match ends whether or not the text is truncated there:
# before the last character of a whitespace run, and between a letter and a digit or punctuation mark.
_SAFE_SPLIT_PATTERN = re.compile(
    rf"(?={_SPACE}{_NOT_SPACE})|(?<=[A-Za-zぁ-ゔ一-龥])(?=[!-@、。，])"
)


def split_into_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_chars`` characters, preserving its tokenization."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    """Executor-side BPE encoder and decoder, created once per task."""

    def __init__(self, rank_data: bytes, chunk_chars: int):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_data.splitlines())
        }
        self._splitting, self._whole = (
            tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"(?s).+")
        )
        self._chunk_chars = chunk_chars
        self._spaces = "".join(re.findall(_SPACE, "".join(map(chr, range(0x3001)))))

    def encode(self, text: str) -> bytes:
        packed_chunks = []
        for chunk in split_into_chunks(text, self._chunk_chars):
            # Trailing whitespace is a single match. Encode it separately, as a long run overflows tiktoken's regex stack.
            stripped = chunk.rstrip(self._spaces)
            packed_chunks.append(
                np.array(self._splitting.encode_ordinary(stripped), TOKEN_ID).tobytes()
            )
            if len(stripped) < len(chunk):
                packed_chunks.append(
                    np.array(
                        self._whole.encode_ordinary(chunk[len(stripped) :]), TOKEN_ID
                    ).tobytes()
                )
        return b"".join(packed_chunks)

    def decode(self, packed_ids: bytes | None) -> bytes | None:
        try:
            return self._splitting.decode_bytes(
                np.frombuffer(packed_ids or b"", TOKEN_ID).tolist()
            )
        except (KeyError, ValueError):
            return None


class Tokenizer:
    """Column functions for one vocabulary. The driver broadcasts the rank file, so executors need no local copy.

    Token ids are packed as little-endian unsigned 32-bit integers, the layout that training data loaders memory-map.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        chunk_chars: int = CHUNK_CHARS,
    ):
        """``rank_file`` defaults to ``RANK_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
        path = Path(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
        self._ranks = spark.sparkContext.broadcast(path.read_bytes())
        self._chunk_chars = chunk_chars

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed token ids. Null yields no tokens, and special tokens are treated as ordinary text."""
        return self._applied(
            text,
            lambda codec, texts: list(map(codec.encode, decode_strings(texts))),
            "binary",
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode packed token ids to raw bytes, which may end in the middle of a character.

        Null input yields empty bytes. A truncated or out-of-vocabulary id yields null.
        """
        return self._applied(
            token_ids,
            lambda codec, packed_ids: list(map(codec.decode, packed_ids.to_pylist())),
            "binary",
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` bytes, using one Python worker instead of two."""

        def encode_and_decode(codec: _Codec, texts: pa.Array) -> list[tuple]:
            return [
                (packed_ids, codec.decode(packed_ids))
                for packed_ids in map(codec.encode, decode_strings(texts))
            ]

        return self._applied(
            text, encode_and_decode, "struct<token_ids: binary, decoded: binary>"
        )

    def _applied(
        self,
        column: Column | str,
        func: Callable[[_Codec, pa.Array], list],
        result_type: str,
    ) -> Column:
        return map_values(
            column,
            lambda: partial(func, _Codec(self._ranks.value, self._chunk_chars)),
            result_type,
        )


def encode_documents(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and the bytes ``decoded`` from the ids, without a shuffle.

    Null and empty texts yield no tokens and decode to empty bytes.
    """
    result = col("token_ids")
    n_tokens = (octet_length(result.token_ids) / TOKEN_ID.itemsize).cast("bigint")
    encoded_df = docs_df.withColumn("token_ids", tokenizer.round_trip("text"))
    return encoded_df.withColumns(
        {"token_ids": result.token_ids, "n_tokens": n_tokens, "decoded": result.decoded}
    )


def with_digests(encoded_df: DataFrame) -> DataFrame:
    """Replace ``decoded`` with the checksums ``ids_sha256`` and ``decoded_sha256``, so consumers can verify the ids."""
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(digests).drop("decoded")
