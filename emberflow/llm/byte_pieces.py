"""Byte-level BPE by a rank file, with the tiktoken library.

A rank file lists byte strings in merge order. Texts are cut by the split
pattern, each cut is encoded alone, and special tokens are ordinary text.
Nothing of a text is kept once it is encoded, so a worker's memory does not grow
with the number of different words.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# White space so long that the split pattern would run out of stack; all but its last character, if a word follows, is one cut.
LONG_GAP = 100_000
_long_gaps = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_GAP},}}").finditer


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file in the order of their ranks."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, file))
    return [piece for _, piece in ranked]


class Codec:
    """Encodes and decodes texts by byte strings in merge order; workers get these and load them once."""

    _loaded: dict[tuple[bytes, ...], Codec] = {}

    def __init__(self, pieces: tuple[bytes, ...]):
        import tiktoken

        self.pieces = pieces
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._by_pattern = partial(tiktoken.Encoding, "byte pieces", mergeable_ranks=ranks, special_tokens={})
        self._encoding = self._by_pattern(pat_str=SPLIT_PATTERN)

    @classmethod
    def load(cls, pieces: tuple[bytes, ...]) -> Codec:
        if pieces not in cls._loaded:
            cls._loaded[pieces] = cls(pieces)
        return cls._loaded[pieces]

    def __reduce__(self):
        return Codec.load, (self.pieces,)

    @cached_property
    def _one_cut(self):
        """Encodes white space without cutting it; made only where a text needs it."""
        return self._by_pattern(pat_str=r"\s+")

    @property
    def size(self) -> int:
        """Number of pieces; greater ids than this are free."""
        return len(self.pieces)

    def encode(self, text: str) -> np.ndarray:
        ids, at = [], 0
        for gap in _long_gaps(text) if len(text) > LONG_GAP else ():
            end = gap.end() - (gap.end() < len(text))
            ids += self._encoding.encode_ordinary(text[at:gap.start()]) + self._one_cut.encode_ordinary(text[gap.start():end])
            at = end
        return np.array(ids + self._encoding.encode_ordinary(text[at:]), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return self._encoding.decode_bytes(ids)


def codec_from(path: str) -> Codec:
    return Codec.load(tuple(read_ranks(path)))


def encode_column(text: Column, codec: Codec) -> Column:
    """The ids of a text column, without special tokens; a null text is empty."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        parts = [codec.encode(text.as_py() or "") for text in texts]
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in parts]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *parts])))

    return encode(text)


def decode_column(ids: Column, codec: Codec) -> Column:
    """The bytes that a column of ids stands for."""

    @F.arrow_udf(BinaryType())
    def decode(lists: pa.Array) -> pa.Array:
        flat, at = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))).tolist()
        return pa.array([codec.decode(flat[i:j].tolist()) for i, j in zip(at[:-1], at[1:], strict=True)], pa.binary())

    return decode(ids)


def encode_texts(documents: DataFrame, codec: Codec) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``documents`` (doc_id, text).

    ``ids`` are those of the whole text and ``decoded`` the bytes they stand
    for. Null and empty texts have no ids. Rows are independent, so repeated
    rows give repeated results; further columns are ignored.
    """
    encoded = documents.select(F.col("doc_id").cast("long"), encode_column(F.col("text").cast("string"), codec).alias("ids"))
    return encoded.withColumn("decoded", decode_column(F.col("ids"), codec))


def token_digests(documents: DataFrame, codec: Codec) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes of every text."""
    return encode_texts(documents, codec).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of every document, by the rank file in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), codec_from(path))
