"""Quality rules for texts, with repetition measured from a suffix array.

The words of each text are sorted by what follows them (a suffix array, built
by prefix doubling), and neighbours in that order give longest common
prefixes. Every suffix of a longest-common-prefix interval begins a copy of a
maximal repeated run of words, and the longest such run at a position is the
larger of its two neighbouring prefixes, so the union of the repeats' spans
comes straight from the array. A text fails when those spans cover too much of
it or one repeat is too long a part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.words import Words, word_slices

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_WORDS_PERCENT = 50
# A repeat counts from this many words on; headings and set phrases that good texts repeat are shorter.
REPEAT_WORDS = 16
# Highest share of a text's words that repeats may cover, and that the longest repeat may have. A passage that
# stands twice covers twice its length, far less than the repeated three-word windows may.
MAX_COVERED = 0.2
MAX_LONGEST = 0.1

_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_repeated", "longest_repeat")


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, how many words from it on stand a second time in the same text.

    All texts of the slice share one suffix array; the text's number comes
    first in the sort key, so no repeat crosses texts. Each round doubles the
    length that the order takes into account and sorts only words whose place
    is not settled.
    """
    n = len(words.hashes)
    if not n:
        return np.zeros(0, dtype=np.int64)
    text = words.text_of_word()
    ends = words.first[1:][text]
    _, kinds = np.unique(words.hashes, return_inverse=True)
    key = text * np.int64(n) + kinds
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, dtype=np.int64)
    levels = []
    active, sorted_key, base = order, key[order], np.zeros(n, dtype=np.int64)
    places = np.arange(n)
    length = 1
    while True:
        new = np.empty(len(active), dtype=bool)
        new[0] = True
        new[1:] = (sorted_key[1:] != sorted_key[:-1]) | (base[1:] != base[:-1])
        group = np.maximum.accumulate(np.where(new, places, 0))
        rank[active] = group
        levels.append(rank.copy())
        last = np.append(new[1:], True)
        open_ = ~(new & last)
        active, base, places = active[open_], group[open_], places[open_]
        if not len(active):
            break
        after = active + length
        inside = after < ends[active]
        follow = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(base * np.int64(n + 1) + follow, kind="stable")
        active, sorted_key = active[by], follow[by]
        length *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    pairs = np.flatnonzero(levels[0][left] == levels[0][right])
    a, b = left[pairs].copy(), right[pairs].copy()
    common = np.zeros(len(pairs), dtype=np.int64)
    for step in range(len(levels) - 1, -1, -1):
        same = (a < ends[left[pairs]]) & (b < ends[right[pairs]])
        same &= levels[step][np.minimum(a, n - 1)] == levels[step][np.minimum(b, n - 1)]
        # A rank of this level is shared only by runs that agree on 2**step words or end before.
        fits = (a + (1 << step) <= ends[left[pairs]]) & (b + (1 << step) <= ends[right[pairs]])
        jump = np.where(same & fits, 1 << step, 0)
        common, a, b = common + jump, a + jump, b + jump
    repeats = np.zeros(n, dtype=np.int64)
    np.maximum.at(repeats, left[pairs], common)
    np.maximum.at(repeats, right[pairs], common)
    return repeats


def covered_words(repeats: np.ndarray, size: int, span: np.ndarray | int) -> np.ndarray:
    """Which words lie in the span of a repeat of ``size`` words or more."""
    at = np.flatnonzero(repeats >= size)
    change = np.zeros(len(repeats) + 1, dtype=np.int64)
    change[at] += 1
    np.subtract.at(change, at + (span if np.isscalar(span) else span[at]), 1)
    return np.cumsum(change[:-1]) > 0


def _measure(texts: pa.Array) -> list[np.ndarray]:
    """The columns of _COLUMNS for an array of texts."""
    parts = []
    for low, high, words in word_slices(texts, lower=False):
        repeats = longest_repeats(words)
        first = words.first
        per_text = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[first])
        head = (words.data & 0xC0) != 0x80
        head_count = np.concatenate(([0], np.cumsum(head)))
        longest = np.zeros(high - low, dtype=np.int64)
        np.maximum.at(longest, words.text_of_word(), repeats)
        symbol = np.isin(words.data, np.frombuffer(SYMBOLS.encode(), dtype=np.uint8))
        parts.append([
            np.diff(first),
            per_text(head_count[words.end] - head_count[words.start]),
            np.diff(np.concatenate(([0], np.cumsum(symbol)))[words.offsets]),
            _repeated_lines(words),
            per_text(covered_words(repeats, 3, 3)),
            per_text(covered_words(repeats, REPEAT_WORDS, repeats)),
            longest,
        ])
    return [np.concatenate(x) for x in zip(*parts, strict=True)]


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of their text."""
    data, offsets = words.data.tobytes(), words.offsets.tolist()
    counts = np.zeros(len(offsets) - 1, dtype=np.int64)
    for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        lines = data[low:high].split(b"\n")
        if len(lines) > 1 and len(distinct := set(lines)) < len(lines):
            blank = [x for x in distinct if not x.strip(b" \t\r\x0b\x0c")]
            counts[i] = len(lines) - sum(map(lines.count, blank)) - (len(distinct) - len(blank))
    return counts


def text_quality(documents: DataFrame) -> DataFrame:
    """Measures and verdicts of every text, one row per row of ``documents`` (doc_id, text).

    Returns doc_id, the measures of _COLUMNS, ``base_failed`` (too few words,
    or over half of them in repeated three-word windows) and ``kept`` (neither
    base_failed nor over the limits on repeats). Null and empty texts have no
    words and fail. Repeated rows are judged alike, further columns are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, _measure(batch.column(1)))], names=["doc_id", *_COLUMNS])

    columns = ", ".join(f"{x} long" for x in _COLUMNS)
    measured = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, f"doc_id long, {columns}")
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_WORDS_PERCENT * n)
    repetitive = (F.col("n_repeated") > MAX_COVERED * n) | (
        (F.col("longest_repeat") >= REPEAT_WORDS) & (F.col("longest_repeat") > MAX_LONGEST * n))
    judged = measured.withColumns({"base_failed": failed, "kept": ~failed & ~repetitive})
    repeats = ("n_repeated", "longest_repeat")
    return judged.select(*[x for x in judged.columns if x not in repeats], *repeats)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return text_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
