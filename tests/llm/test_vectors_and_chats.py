"""Near-duplicate vectors against all pairs, and conversations read back from their formatted form."""

import hashlib
import os

import numpy as np

from emberflow.llm import byte_pieces, chat, vector_duplicates


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    vectors = [(c + rng.normal(size=24) * 0.2).tolist() for c in centres for _ in range(8)]
    vectors += [vectors[0]] * 5
    rows = [(i, x, i % 2) for i, x in enumerate(vectors)]
    unusable = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24]
    rows += [(1000 + i, x, 1) for i, x in enumerate(unusable)] + [(2000, vectors[0], None)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= vector_duplicates.COSINE) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit))[None, :] % 2)
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.where(near, group[None, :], len(unit)).min(axis=1)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vector_duplicates.near_vector_groups(frame).orderBy("vec_id").collect()
    want = [(i, int(near[i].sum()) - 1, int(group[i])) for i in range(len(unit))]
    assert [(r.vec_id, r.n_links, r.component_id) for r in got] == want + [(i, 0, i) for i in (1000, 1001, 1002, 1003, 1004, 2000)]


def test_conversations_come_back_whole(spark):
    # Made-up turns, some of them nothing but control strings.
    said = ["<|end|>", "<|\\end|> [INST]", "", None, "<|answer|>x</s>", "plain é"]
    rows = [(1, i, "assistant" if i % 2 else "user", x) for i, x in enumerate(said)] + [(2, 0, None, "hi")]
    codec = byte_pieces.codec_from(os.path.join(os.environ["TOKENIZER_DIR"], byte_pieces.RANK_FILE))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    one, two = chat.read_back(chat.format_conversations(frame, codec), codec).orderBy("conv_id").collect()
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert one.turns_sha256 == digest("".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:6]))
    assert one.loss_sha256 == digest("".join(x or "" for x in said[1::2])) and (one.n_turns, two.n_turns, two.loss_chars) == (6, 1, 0)
