"""Chat formatting with one training example for every assistant turn.

A conversation becomes one marked-up text. Each assistant turn is an example of
its own: its context is all text before the reply, and only the reply is
trained on. Examples hold their whole context, so storing all those of a
conversation takes space with the square of its turns; digests read them as
they are made and keep none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BREAK, END = "<|im_start|>", "\n", "<|im_end|>\n"
# Strings that common templates use as marks: <|name|>, <s>, </s>, [INST], [/INST].
CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])"
# Turns of one conversation that are put in order together.
TURNS_AT_ONCE = 1000


def escape(text: Column) -> Column:
    """Put a backslash inside every control string and double the others."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_turns(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The formatted text of every conversation, in one row per turn.

    Returns ``id_col``, ``position`` (from 1), ``head`` and ``body`` (marks and role,
    then the escaped text and its end mark), ``start`` and ``stop`` (the characters
    of the conversation before the row and up to its end), and ``trainable``.
    Null roles and texts are empty. Turns with equal numbers, repeated rows
    included, follow each other by role and text; null numbers come first, and a
    null conversation id is one conversation. Long conversations are ordered in
    blocks of turn numbers, which only share their lengths.
    """
    text, role = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (text_col, role_col))
    turns = df.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{turn_col}`").alias("turn"),
        F.floor(F.col(f"`{turn_col}`") / TURNS_AT_ONCE).alias("block"),
        role.alias("role"),
        F.concat(F.lit(START), escape(role), F.lit(BREAK)).alias("head"),
        F.concat(escape(text), F.lit(END)).alias("body"),
    )
    order = Window.partitionBy("id", "block").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body")
    placed = turns.select(
        "*",
        F.row_number().over(order).alias("n"),
        F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("reached"),
    )
    blocks = turns.groupBy("id", "block").agg(F.count(F.lit(1)).alias("turns"), F.sum(size).alias("chars"))
    before = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("id").alias("block_id"),
        F.col("block").alias("block_no"),
        F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("turns_before"),
        F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("chars_before"),
    )
    same = F.col("id").eqNullSafe(F.col("block_id")) & F.col("block").eqNullSafe(F.col("block_no"))
    stop = F.col("chars_before") + F.col("reached")
    return placed.join(offsets, same).select(
        F.col("id").alias(id_col),
        (F.col("turns_before") + F.col("n")).alias("position"),
        "head",
        "body",
        (stop - size).alias("start"),
        stop.alias("stop"),
        (F.col("role") == "assistant").alias("trainable"),
    )


def expand_examples(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One example per assistant turn: ``id_col``, ``position`` of the reply,
    ``context`` (every earlier turn and the mark that opens the reply, which the
    example starts with but isn't trained on), its length ``context_chars``, and
    ``reply`` (escaped, with its end mark)."""
    turn = F.struct("position", "head", "body", "start", "trainable")
    conversations = formatted.groupBy(F.col(f"`{id_col}`").alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body)), "")
    replies = conversations.select("id", text.alias("text"), F.explode(F.filter("turns", lambda t: t.trainable)).alias("turn"))
    size = F.col("turn.start") + F.length("turn.head")
    return replies.select(
        F.col("id").alias(id_col),
        "turn.position",
        F.substr("text", F.lit(1), size.cast("int")).alias("context"),
        size.alias("context_chars"),
        F.col("turn.body").alias("reply"),
    )


def example_texts(examples: DataFrame, formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The whole text of the given examples, for reading a batch of them:
    ``id_col``, ``position``, ``context``, ``reply``. The size of the result grows
    with the square of the turns if all examples of a conversation are given."""
    turns = formatted.select(F.col(f"`{id_col}`").alias("id"), F.col("position").alias("at"), "head", "body")
    joined = examples.join(turns, F.col(f"`{id_col}`").eqNullSafe(F.col("id")) & (F.col("at") <= F.col("position")))
    part = F.when(F.col("at") == F.col("position"), F.col("head")).otherwise(F.concat("head", "body"))
    parts = joined.groupBy(f"`{id_col}`", "position", "reply").agg(F.sort_array(F.collect_list(F.struct("at", part.alias("part")))).alias("parts"))
    return parts.select(f"`{id_col}`", "position", F.array_join("parts.part", "").alias("context"), "reply")


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The role and text of every turn, from the formatted text alone."""
    role = F.expr(f"substring(head, {len(START) + 1}, length(head) - {len(START + BREAK)})")
    return formatted.select(f"`{id_col}`", "position", unescape(role).alias("role"), reply_text("body").alias("text"))


def reply_text(body: str) -> Column:
    """The original text of a formatted turn or reply."""
    return unescape(F.expr(f"substring({body}, 1, length({body}) - {len(END)})"))


def conversation_digests(formatted: DataFrame, examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What each formatted conversation says when it is read back.

    Returns ``id_col``, ``n_turns``, ``turns_sha256`` (role, line break, text, line
    break of every turn), ``loss_chars`` and ``loss_sha256`` (the texts under the
    loss mask, joined), ``formatted_chars``, and ``contexts_sha256`` (the SHA-256 of
    every example's context in hexadecimal, joined). A digest needs its text in one
    piece, so a conversation must fit in the memory of a task.
    """

    def joined(parts: str, field: str = "text") -> Column:
        return F.array_join(F.transform(F.sort_array(parts), lambda p: p[field]), "")

    line = F.concat("role", F.lit("\n"), "text", F.lit("\n"))
    turns = read_back(formatted, id_col).select(F.col(f"`{id_col}`").alias("id"), F.struct("position", line.alias("text")).alias("turn"))
    replies = examples.select(F.col(f"`{id_col}`").alias("id"), F.struct("position", reply_text("reply").alias("text"), F.sha2("context", 256).alias("context")).alias("reply"))
    sizes = formatted.select(F.col(f"`{id_col}`").alias("id"), "stop")
    whole = turns.unionByName(replies, allowMissingColumns=True).unionByName(sizes, allowMissingColumns=True)
    whole = whole.groupBy("id").agg(F.collect_list("turn").alias("turns"), F.collect_list("reply").alias("replies"), F.max("stop").alias("chars"))
    return whole.select(
        F.col("id").alias(id_col),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.length(joined("replies")).cast("long").alias("loss_chars"),
        F.sha2(joined("replies"), 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
        F.sha2(joined("replies", "context"), 256).alias("contexts_sha256"),
    )
