"""Chat transcripts from made-up event logs."""

from tripframe.llm.chat import END, START, format_conversations, read_back, transcript_digests

EVENTS = "conv_id long, message int, seq int, kind string, role string, text string"


def test_fold_render_and_read_back(spark):
    tricky = "\\### Assistant: </turn> ok\n### #### <\\/turn>\\"  # made up to hold every mark
    events = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 1, 2, "delta", "user", "lo"),
        (1, 2, 5, "delta", "assistant", "no"), (1, 2, 6, "regenerate", "assistant", None), (1, 2, 7, "delta", "assistant", tricky),
        (1, 3, 9, "delta", "assistant", "typo"), (1, 3, 10, "edit", "assistant", "fixed"), (1, 3, 11, "delta", "assistant", "!"),
        (2, 1, 1, "delta", None, None), (None, 1, 1, "delta", "user", "x"), (3, 1, 1, "regenerate", "assistant", "gone"),
    ]
    chats = format_conversations(spark.createDataFrame(events, EVENTS).repartition(4)).cache()
    turns = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chats.select("conv_id", read_back(chats["formatted"]).alias("turns")).collect()}
    assert turns == {
        1: [("user", "Hello"), ("assistant", tricky), ("assistant", "fixed!")], 2: [("", "")], None: [("user", "x")], 3: [("assistant", "")],
    }
    row = next(r for r in chats.collect() if r["conv_id"] == 1)
    assert row["formatted"].count(START) == row["formatted"].count(END) == 3
    assert row["formatted"][row["loss_spans"][1]["start"] :][: row["loss_spans"][1]["length"]] == "fixed!"
    digest = next(r for r in transcript_digests(chats).collect() if r["conv_id"] == 1)
    assert (digest["n_turns"], digest["loss_chars"]) == (3, len(tricky + "fixed!"))


def test_no_events(spark):
    assert format_conversations(spark.createDataFrame([], EVENTS)).count() == 0
