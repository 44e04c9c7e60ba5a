"""The conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from propel.llm import chat


def test_every_turn_and_the_learned_text_read_back(spark):
    rng = random.Random(6)
    bits = ["</s>", "<s>", "[INST]", "[/INST]", "<|start|>", "<|end|>", "<|next|>", "<|text|>", "\\", "$1", "<", "|", "\n",
            "é", "ok ", "[", "😀", ""]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "<|end|>"]),
             rng.choice([None, "".join(rng.choices(bits, k=rng.randint(0, 9)))]))
            for c in range(200) for t in range(rng.randint(1, 7))]
    rows += [(None, 1, "user", "no id"), (0, 1, "assistant", "again"), (0, 1, "assistant", "again")]
    said = defaultdict(list)
    for c, t, role, text in rows:
        said[c].append((t, role or "", text or ""))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    got = chat.digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(got) == len(said)
    for r in got:
        turns = sorted(said[r.conv_id])
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (
            len(turns), digest("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(learned), digest(learned))


def test_adjacent_turns_of_one_role_share_a_block(spark):
    rows = [(1, 1, "user", "a"), (1, 3, "assistant", "</s>"), (1, 2, "user", "b"), (1, None, "system", "x")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert made.first().formatted == ("<|start|>system<|text|>x<|end|><|start|>user<|text|>a<|next|>b<|end|>"
                                      "<|start|>assistant<|text|><\\/s><|end|>")
    assert chat.digests(made.sparkSession.createDataFrame(
        [], "conv_id long, turn int, role string, text string")).count() == 0
