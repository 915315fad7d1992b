"""Chat formatting: exact round trips and best branches.  All turns are made up for the test."""

from metroframe.llm.chat_format import conversation_messages, format_trees, format_turns, read_turns

NASTY = ["", "\\", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|>", "<\\\\s>[INST] a [/INST]</s>", "<<SYS>>x<</SYS>>", "a\\nb\n", "é<|x|>"]


def test_turns_survive_the_round_trip():
    turns = [(role, text) for text in NASTY for role in ("user", "assistant", "a\nb\\n", "<|im_end|>")]
    formatted, spans = format_turns(turns)
    assert read_turns(formatted) == turns
    assert len(spans) == len(NASTY)
    assert formatted.count("<|im_end|>") == len(turns)


def test_best_branch_of_each_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 3.0),
            (1, 4, 3, "user", "more", 3.0), (1, 4, 3, "user", "less", 3.0),
            (2, 1, 9, None, None, None), (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    got = {(r.tree_id, r.leaf): read_turns(r.formatted) for r in format_trees(messages).collect()}
    assert got == {(1, 4): [("user", "q"), ("assistant", "good"), ("user", "more")], (2, 1): [("", "")]}
    assert {(r.tree_id, r.leaf) for r in format_trees(messages, 2).collect()} == {(1, 4), (1, 2), (2, 1)}
    assert format_trees(messages.limit(0)).collect() == []


def test_long_conversations_keep_their_order(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", f"{c} {t} {NASTY[t % len(NASTY)]}") for c in range(3) for t in range(70)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    got = {r.tree_id: r for r in format_trees(conversation_messages(table)).collect()}
    for c in range(3):
        turns = [(role, text) for i, _, role, text in rows if i == c]
        assert read_turns(got[c].formatted) == turns
        assert len(got[c].loss_spans) == 35
