"""Token files against the tokenizers library on whole texts, and their selective reads."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from emberflow.llm import token_files
from emberflow.storage import new_run_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
ODD = [None, "", " \n\t ", "It's; it'S don't.,now ...and., (so). A.B. x\x01y \x01 z", "é é ́x ＡＢ 世界.  ß q r\x85s\x1ct",
       "<|endoftext|> a<|endoftext|>. b", "word " * 5000, "x" * 3000]


def whole(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [[*tokenizer.encode(x or "", add_special_tokens=False).ids, 2] for x in texts]


def test_words_encode_like_whole_texts(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("ab'stre.,! \n\x01éß́١²<|") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    encoder = token_files.encoder_from(spark, PATH)
    assert [x.tolist() for x in encoder.encode(pa.array(texts), 2)] == whole(texts)


def test_files_come_back_in_order(spark):
    rows = [(i * 7 % 11 - 3, x, "clash") for i, x in enumerate(ODD)] + [(2, "again", "clash"), (None, "first of all", "clash")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    folder = new_run_dir(spark, "token-test")
    token_files.write_token_files(documents, token_files.encoder_from(spark, PATH), folder)
    stored = token_files.read_token_files(spark, folder)
    got = stored.withColumn("crc", token_files.ids_crc32(stored.ids)).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((x[0] for x in rows), key=lambda x: (x is not None, x))
    want = sorted((r[0] or -99, ids) for r, ids in zip(rows, whole([x[1] for x in rows]), strict=True) if r[0] != 2)
    assert sorted((r.doc_id or -99, r.ids) for r in got if r.doc_id != 2) == want
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert all(r.crc == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) for r in got)


def test_lengths_are_read_without_ids(spark):
    folder = new_run_dir(spark, "token-test")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), token_files.encoder_from(spark, PATH), folder)
    stored = token_files.read_token_files(spark, folder)
    assert stored.count() == 0
    plan = stored.where("doc_id = 5").select("n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,5)" in plan and "ids:array" not in plan
