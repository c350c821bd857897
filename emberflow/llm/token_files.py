"""Token ids of a corpus in Parquet files that can be read by part.

A file holds one row per document, in ascending doc_id order over all files:
doc_id, the file's number, the ids before the document in its file, its number
of ids, and the ids as a list column. Ids are dictionary-encoded (a vocabulary
of some ten thousand entries takes two bytes an id), ascending numbers
delta-encoded. Row groups and pages have set sizes, and page indexes hold the
least and greatest doc_id of each page, so a reader of some documents skips the
other pages, and a reader of lengths never touches the ids.

Texts are split at ASCII white space before they are encoded. The vocabularies
meant here never join characters over white space, so every distinct word is
encoded once and its ids are copied to all its places.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from emberflow.llm.words import list_array, text_slices
from emberflow.storage import new_run_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
# Distinct words whose ids a task keeps between texts, and how many are encoded as one text.
WORDS_KEPT = 500_000
WORDS_AT_ONCE = 50
# A character that is a token of its own between spaces.
DIVIDER = "\x01"
# Bytes of text that a task encodes at a time, or one longer text.
TEXT_BYTES = 4 << 20
FILE_SCHEMA = "doc_id long, file int, first long, n_tokens long, ids array<int>"
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",      # delta encoding where a dictionary does not pay
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


class WordEncoder:
    """Ids of texts by a vocabulary file of the tokenizers library that drops white space."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self._tokenizer = None

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "_tokenizer": None}

    def _start(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(self.vocabulary)
        self._divider_id, = self._tokenizer.encode(DIVIDER, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._ids = np.empty(0, dtype=np.int32)
        self._ends = np.zeros(1, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype=np.int32) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of distinct words; many are encoded as one text, with a control character between them."""
        plain = [x for x in words if DIVIDER not in x]
        texts = [f" {DIVIDER} ".join([*plain[i:i + WORDS_AT_ONCE], ""]) for i in range(0, len(plain), WORDS_AT_ONCE)]
        ids = np.concatenate([np.empty(0, np.int32), *self._encode(texts)])
        at = np.flatnonzero(ids == self._divider_id)
        with_divider = [x for x in words if DIVIDER in x]
        alone = self._encode(with_divider)
        sizes = np.concatenate((np.diff(at - np.arange(len(at)), prepend=0), [len(x) for x in alone])).astype(np.int64)
        self._places.update(zip(plain + with_divider, range(len(self._places), len(self._places) + len(words)), strict=True))
        self._ends = np.concatenate((self._ends, len(self._ids) + np.cumsum(sizes)))
        self._ids = np.concatenate((self._ids, np.delete(ids, at), *alone))

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """The ids of each text, with ``end_id`` last; null is empty."""
        if self._tokenizer is None:
            self._start()
        if len(self._places) > WORDS_KEPT:
            self._forget()
        # Stops after a letter are encoded by themselves in any case; apart from their words, more words are alike.
        spaced = pc.replace_substring_regex(texts.fill_null(""), r"([a-z])([.,]+\s)", r"\1 \2")
        split = pc.ascii_split_whitespace(spaced)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [x for x in distinct if x not in self._places]
        if new:
            self._learn(new)
        order = np.array([self._places[x] for x in distinct], dtype=np.int64)[words.indices.to_numpy()]
        lengths = (self._ends[1:] - self._ends[:-1])[order]
        ends = np.cumsum(lengths)
        taken = self._ids[np.arange(int(lengths.sum())) + np.repeat(self._ends[order] - ends + lengths, lengths)]
        per_text = np.concatenate(([0], np.cumsum(split.value_lengths().to_numpy())))
        cuts = np.concatenate(([0], ends))[per_text]
        return [np.append(taken[i:j], np.int32(end_id)) for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


def encoder_from(spark: SparkSession, path: str) -> WordEncoder:
    """The encoder of a vocabulary file; ``path`` may be in any store that the driver's session or machine reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return WordEncoder(file.read())
    return WordEncoder(spark.read.option("wholetext", True).text(path).first()[0])


def write_token_files(documents: DataFrame, encoder: WordEncoder, folder: str, end_id: int = END_ID) -> None:
    """Write the ids of every row of ``documents`` (doc_id, text) to new files in ``folder``.

    Null and empty texts hold ``end_id`` alone. Rows with one doc_id stay
    separate rows next to each other, a null doc_id comes first, and further
    columns are ignored. An empty table gives a file without rows. Texts of any
    length are encoded whole; those of a task stream through it in small groups.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, high, _, _ in text_slices(batch.column(1), TEXT_BYTES):
                part = batch.slice(low, high - low)
                ids = encoder.encode(part.column(1), end_id)
                sizes = np.array([len(x) for x in ids], dtype=np.int64)
                ends = first + np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.full(len(ids), file, dtype=np.int32)), pa.array(ends - sizes),
                    pa.array(sizes), list_array(ids, pa.int32()),
                ], names=["doc_id", "file", "first", "n_tokens", "ids"])
                first = int(ends[-1])

    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first()))
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**FILE_OPTIONS).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents; ``start`` counts the ids of all documents before.

    Spark reads only the columns and pages that are asked for. The table that
    adds up the files has one small row for each of them, so it is broadcast.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return files.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of lists of ids as little-endian 32-bit integers."""

    @F.arrow_udf(LongType())
    def digest(lists: pa.Array) -> pa.Array:
        flat = lists.flatten().to_numpy().astype("<u4")
        ends = np.cumsum(lists.value_lengths().to_numpy())
        return pa.array([zlib.crc32(x) for x in np.split(flat, ends[:-1])] if len(ends) else [], pa.int64())

    return digest(ids)


def stored_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """What the token files of all documents hold, by the vocabulary in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    encoder = encoder_from(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    folder = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), encoder, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))
