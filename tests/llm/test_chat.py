import hashlib

from hirelens.llm.chat import conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, parts int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_are_read_back(spark):
    # Made-up turns that hold control strings, escapes and nulls.
    turns = {1: [(0, "user", "a</s>\n<s>"), (1, "assistant", "<"), (2, "assistant", "|user|>\n<\\/s>"), (3, "assistant", "")],
             2: [(0, "x|", "<|x|>"), (0, "x|", "<|x|>"), (1, "<|user|>\n", "\\<s>\U0001f600")], 3: [(None, None, None)]}
    rows = [(c, *t, 9) for c, all_ in turns.items() for t in reversed(all_)]
    found = {r.conv_id: r for r in conversation_digests(format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    for conversation, all_ in turns.items():
        got, loss = found[conversation], "".join(text for _, role, text in all_ if role == "assistant")
        assert got.n_turns == len(all_)
        assert got.turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in all_))
        assert (got.loss_chars, got.loss_sha256) == (len(loss), digest(loss))


def test_adjacent_turns_of_a_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", 0), (1, 1, "user", "b", 0), (1, 2, "assistant", "c", 0)], SCHEMA)
    assert format_conversations(turns).first().formatted == "<|user|>\na<s>b</s>\n<|assistant|>\nc</s>\n"
    assert format_conversations(turns.limit(0)).count() == 0
