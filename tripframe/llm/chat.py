"""Chat transcripts rebuilt from event logs and rendered for training.

A conversation is a log of events. ``delta`` appends text to a message as it is streamed,
``regenerate`` throws the message's text away before a new answer is streamed, and ``edit`` replaces
it. Folding a conversation's events in order gives its final messages, which are rendered with turn
marks. Control strings inside texts are escaped, so that a rendered transcript can be read back
without loss. All of it is native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is rendered as START role NEWLINE text END; inside texts neither START nor END can occur.
START, END = "### ", "</turn>\n"
#: A backslash goes before each backslash and into each control string.
_ESCAPED = r"(\\|(?<=##)#|(?<=<)/(?=turn>))"


def escape(text: Column) -> Column:
    """``text`` with a backslash before every backslash and inside every turn mark."""
    return F.regexp_replace(text, _ESCAPED, r"\\$1")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_messages(events: DataFrame) -> DataFrame:
    """(conv_id, turns): the final messages of every conversation, as an array of (role, text).

    ``events`` has conv_id, message (place in the conversation), seq (order of events), kind
    (delta, edit or regenerate), role and text. Events are first folded per message, so that a
    conversation's row holds only its final texts. Null texts are empty, a null role is written as
    an empty one, unknown kinds count as deltas, and repeated events apply again. Equal ``seq``
    values are taken in the order of kind and text. A message without events doesn't exist; an
    empty log gives no conversations.
    """
    event = F.struct(
        "seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("role", F.lit("")).alias("role"),
    )
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i).otherwise(-1))
    live = F.slice("log", F.greatest(F.array_max(resets), F.lit(0)) + 1, F.size("log"))
    texts = F.transform(F.filter(live, lambda e: e["kind"] != "regenerate"), lambda e: e["text"])
    turn = F.struct("message", F.element_at("log", -1)["role"].alias("role"), F.array_join(texts, "").alias("text"))
    turns = log.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def render(turns: Column) -> Column:
    """An array of (role, text) as one text with turn marks."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(END))), ""
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans): transcripts for training on the assistant's texts.

    ``loss_spans`` holds (start, length) in characters of ``formatted`` for each text of an assistant
    turn, in order; a model is trained on these characters only.
    """
    folded = fold_messages(events)
    formatted = folded.select("conv_id", render(F.col("turns")).alias("formatted"))
    return formatted.withColumn("loss_spans", _loss_spans(F.col("formatted")))


def _rendered_turns(formatted: Column) -> Column:
    """The parts of a transcript that end in END, each without it."""
    parts = F.split(formatted, END)
    return F.slice(parts, 1, F.size(parts) - 1)


def _loss_spans(formatted: Column) -> Column:
    head = len(START + "assistant\n")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        size = F.char_length(turn).cast("long")
        span = F.array(F.struct((state["at"] + head).alias("start"), (size - head).alias("length")))
        spans = F.when(turn.startswith(START + "assistant\n"), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + size + len(END)).alias("at"), spans.alias("spans"))

    return F.aggregate(_rendered_turns(formatted), start, step, lambda state: state["spans"])


def read_back(formatted: Column) -> Column:
    """The turns (role, text) of a transcript, unescaped."""

    def turn(part: Column) -> Column:
        body = F.substring(part, len(START) + 1, 2**31 - 1)
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.char_length(role) + 2, F.lit(2**31 - 1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(_rendered_turns(formatted), turn)


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Turns, lengths and checksums of transcripts, all computed from the rendered text."""
    turns = F.transform(read_back(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))
    )
    read = formatted.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.array_join(turns, "").alias("all_text"),
        F.array_join(masked, "").alias("loss_text"), F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id", "n_turns", F.sha2("all_text", 256).alias("turns_sha256"), F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars",
    )
