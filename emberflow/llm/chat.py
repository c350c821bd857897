"""Conversations as token sequences with a loss mask.

Every turn is put together from separately encoded segments and reserved ids
that no text can produce: one opens the turn, one opens its text, with a
different id where the text is to be learned, and one ends it. The loss mask is
a running sum over openings and ends. In the written form the reserved ids are
control strings; where one occurs in a text it is escaped, reversibly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.llm.byte_pieces import Codec, encode_column

LEARNED_ROLE = "assistant"
# Control strings of the reserved ids, which follow the vocabulary in this order.
TURN, TEXT, LEARNED_TEXT, END = CONTROLS = ("<|turn|>", "<|text|>", "<|answer|>", "<|end|>")
# Control strings of other chat templates, which texts should not bring in either.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

# A control string is escaped by a backslash after its first character; one that is escaped already gets another.
_RAW = "|".join(f"(?<={re.escape(x[0])})(?=\\\\*{re.escape(x[1:])})" for x in (*CONTROLS, *FOREIGN))
_ESCAPED = "|".join(f"(?<={re.escape(x[0])})\\\\(?=\\\\*{re.escape(x[1:])})" for x in (*CONTROLS, *FOREIGN))
_unescape = re.compile(_ESCAPED).sub


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _RAW, r"\\")


def unescape(text: str) -> str:
    return _unescape("", text)


def loss_mask(ids: np.ndarray, first_reserved: int) -> np.ndarray:
    """1 for the tokens of texts to be learned, between their opening and their end."""
    opens = np.isin(ids, (first_reserved + 1, first_reserved + 2))
    learned = ids[opens] == first_reserved + 2
    change = np.zeros(len(ids) + 1, dtype=np.int8)
    change[np.flatnonzero(opens)[learned] + 1] += 1
    change[np.flatnonzero(ids == first_reserved + 3)[learned]] -= 1
    return np.cumsum(change[:-1], dtype=np.int8)


def format_conversations(conversations: DataFrame, codec: Codec) -> DataFrame:
    """(conv_id, ids, mask, text): each conversation of ``conversations`` (conv_id, turn, role, text) as one sequence.

    Turns stand in order; rows with the same turn are ordered by role and text,
    and repeated rows are repeated turns. Null roles and texts are empty.
    ``text`` is the written form of ``ids``. Further columns are ignored.
    """
    reserved = codec.size + 1
    escaped = lambda name: escape(F.coalesce(F.col(name).cast("string"), F.lit("")))
    code = lambda x: F.array(F.lit(reserved + CONTROLS.index(x)))
    opening = F.when(F.col("role") == LEARNED_ROLE, code(LEARNED_TEXT)).otherwise(code(TEXT))
    turns = conversations.select("conv_id", "turn", escaped("role").alias("said_by"), escaped("text").alias("said"), "role").select(
        "conv_id", F.struct(
            "turn", "said_by", "said",
            F.concat(code(TURN), encode_column(F.col("said_by"), codec), opening, encode_column(F.col("said"), codec), code(END)).alias("ids"),
        ).alias("row"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows")).select(
        "conv_id", F.flatten(F.col("rows.ids")).alias("ids"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [x.values.to_numpy() for x in batch.column(1)]
            masks = [loss_mask(x, reserved) for x in lists]
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(masks, pa.list_(pa.int8())),
                pa.array([_written(x, codec, reserved) for x in lists], pa.string()),
            ], names=["conv_id", "ids", "mask", "text"])

    return whole.mapInArrow(write, "conv_id long, ids array<int>, mask array<byte>, text string")


def _written(ids: np.ndarray, codec: Codec, reserved: int) -> str:
    """The text that ids stand for, reserved ones as their control strings."""
    at = np.flatnonzero(ids >= reserved)
    parts, last = [], 0
    for i in at.tolist():
        parts += [codec.decode(ids[last:i].tolist()).decode(), CONTROLS[ids[i] - reserved]]
        last = i + 1
    return "".join([*parts, codec.decode(ids[last:].tolist()).decode()])


def read_back(formatted: DataFrame, codec: Codec) -> DataFrame:
    """What formatted conversations (conv_id, ids, mask, text) hold, as counts and digests.

    Turns (role and text, each followed by a newline) come from the written
    form, the learned text from the ids under the mask.
    """
    turn = re.compile(f"{re.escape(TURN)}(.*?)(?:{re.escape(TEXT)}|{re.escape(LEARNED_TEXT)})(.*?){re.escape(END)}", re.DOTALL)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, ids, mask, text in zip(*batch.columns, strict=True):
                turns = [(unescape(role), unescape(said)) for role, said in turn.findall(text.as_py())]
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                edges = np.flatnonzero(np.diff(mask, prepend=0, append=0)).tolist()
                learned = "".join(unescape(codec.decode(ids[i:j].tolist()).decode()) for i, j in zip(edges[::2], edges[1::2], strict=True))
                rows.append({
                    "conv_id": conv_id.as_py(), "n_turns": len(turns),
                    "turns_sha256": digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                    "loss_chars": len(learned), "loss_sha256": digest(learned), "formatted_chars": len(text.as_py())})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return formatted.select("conv_id", "ids", "mask", "text").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
