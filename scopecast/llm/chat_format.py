"""Training examples from conversations: one per assistant reply.

Every reply becomes an example of its own.  All turns before it are context,
and a character span marks the reply as the only part with a loss.  If a
conversation does not end with a reply, a last example without a span holds the
whole conversation, so no turn is lost.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  Texts can hold these strings themselves:
each ``<|`` in a text gets a tilde (``<~|``), each ``<~|`` one more, and so on,
which ``unescaped`` takes back exactly.

Null texts and roles count as empty.  Turns are ordered by turn number (nulls
first), then role and text, so ties and repeated rows have a fixed place.
Rows with a null conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
REPLY_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<$1~|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Columns conv_id, n_turns (in this example), formatted, loss_start, loss_length, is_last.

    ``loss_start`` counts characters from 1; ``loss_length`` is null in an
    example without a trainable reply.
    """
    turn = F.struct(F.col("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    role = lambda t: F.replace(escaped(t["role"]), F.lit("\n"), F.lit(LINE))
    written = whole.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == REPLY_ROLE).alias("is_reply"),
        F.transform("turns", lambda t: F.concat(F.lit(START), role(t), F.lit("\n"), escaped(t["text"]),
                                                F.lit(END))).alias("written"))
    total = F.size("written")
    targets = F.filter(F.sequence(F.lit(1), total),
                       lambda i: F.element_at("is_reply", i) | (i == total))
    header = len(START) + len(REPLY_ROLE) + 1
    length = F.length(F.element_at("written", F.col("n_turns"))) - header - len(END)
    return (written.withColumn("n_turns", F.explode(targets))
            .withColumn("formatted", F.array_join(F.slice("written", 1, F.col("n_turns")), ""))
            .select("conv_id", "n_turns", "formatted",
                    F.when(F.element_at("is_reply", F.col("n_turns")),
                           F.length("formatted") - len(END) - length + 1).alias("loss_start"),
                    F.when(F.element_at("is_reply", F.col("n_turns")), length).alias("loss_length"),
                    (F.col("n_turns") == total).alias("is_last")))


def parsed_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda b: b != "")
    body = lambda b: F.substr(b, F.lit(len(START) + 1))
    cut = lambda b: F.instr(body(b), "\n")
    return F.transform(blocks, lambda b: F.struct(
        unescaped(F.replace(F.substr(body(b), F.lit(1), cut(b) - 1), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescaped(F.substr(body(b), cut(b) + 1)).alias("text")))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: turns, trainable text and sizes."""
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    turns = F.when(F.col("is_last"), parsed_turns(F.col("formatted")))
    reply = F.when(F.col("loss_length").isNotNull(), F.struct("n_turns", unescaped(
        F.substr("formatted", F.col("loss_start"), F.col("loss_length"))).alias("text")))
    per_example = examples.select(
        "conv_id", F.length("formatted").alias("chars"), reply.alias("reply"), turns.alias("turns"))
    parts = per_example.select(
        "conv_id", "chars", "reply", F.size("turns").alias("n"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("sha"))
    loss = F.array_join(F.transform(F.array_sort(F.col("replies")), lambda r: r["text"]), "")
    return (parts.groupBy("conv_id")
            .agg(F.max("n").cast("long").alias("n_turns"), F.max("sha").alias("turns_sha256"),
                 F.collect_list("reply").alias("replies"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"),
                    F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars"))
