"""Round trips of formatted conversations; all chats are made up."""

import hashlib
import random

from marquee.llm.chat_format import chat_digests, formatted_chats, parsed_turns

SNIPPETS = ["<|start|>", "<|end|>", "<|next|>", "<|says|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\\", "<",
            "[", "<\\|end|>", "<\\\\|end|>", "[\\/INST]", "$1", "\n", " ", "é", "😀", "hello", "|end|>", "INST]"]


def made_up_chats():
    rng = random.Random(5)
    text = lambda: rng.choice([None, "", "".join(rng.choice(SNIPPETS) for _ in range(rng.randint(1, 9)))])
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "<|says|>", None]), text())
            for c in range(80) for t in range(rng.randint(1, 7))]
    return [*rows, (500, 1, "user", "twice"), (500, 1, "user", "twice"), (None, None, "assistant", "no id")]


def test_turns_and_mask_survive(spark):
    rows = made_up_chats()
    chats = formatted_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    expected = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] or -1, r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    got = {r.conv_id: r for r in chats.withColumn("turns", parsed_turns(chats.formatted)).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in got.items()} == expected
    for r in chat_digests(chats).collect():
        turns, learned = expected[r.conv_id], "".join(t for role, t in expected[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(turns), len(learned), len(got[r.conv_id].formatted))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()


def test_adjacent_turns_share_a_message_and_texts_hold_no_control_strings(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b</s>"), (1, 2, "assistant", "[INST]"), (1, 3, "user", "<|end|>")]
    row = formatted_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).first()
    assert row.formatted == ("<|start|>user<|says|>a<|end|><|start|>assistant<|says|>b<\\/s><|next|>[\\INST]<|end|>"
                             "<|start|>user<|says|><\\|end|><|end|>")
    assert [s.text for s in row.segments if s.learn] == ["b<\\/s>", "[\\INST]"]


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "conv_id int, turn int, role string, text string, turns int, segments int")
    assert chat_digests(formatted_chats(empty)).count() == 0
