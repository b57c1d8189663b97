"""Conversations as training texts of bounded length with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A text has so many words at most, of which so many repeat what went before.
BUDGET, HISTORY = 2048, 512
ROLE, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What chat templates read as control strings: this one's and the common [INST] and </s>.
_CONTROL = r"(\||/?s>|/?INST\])"
#: Each turn counts for its words and its three marks.
MARKS = 3


def escape(text: Column) -> Column:
    """Break control strings with a backslash after their first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """(conv_id, window, text, context_turns, loss): the conversations as texts of whole turns.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are not read. Turns go by ``turn``, null first, then by role and text; every
    row is a turn, repeated ones too. Null roles and texts are empty.

    Running sums of the turns' words cut a conversation into spans. Each window
    holds one span of new turns. Before them it repeats the system turn that
    opens the conversation and the last turns before the span, as far as
    ``history`` words go; ``context_turns`` counts these. A window keeps to
    ``budget`` words unless one turn alone exceeds what is left for new turns.
    ``loss`` has the start (from 1) and length of each new assistant text in
    ``text``, so every assistant text is learned once.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    head, body = F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TEXT)), escape(F.col("text"))
    marked = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("cost", F.regexp_count("text", F.lit(r"\S+")) + MARKS)
        .withColumns({"index": F.row_number().over(in_order), "end": F.sum("cost").over(so_far)})
        .withColumns({"start": F.col("end") - F.col("cost"), "head": head, "body": body})
        .withColumn("formatted", F.concat("head", "body", F.lit(END)))
    )
    # The system turn is kept apart, so that the history does not repeat it again.
    is_system = (F.col("index") == 1) & (F.col("role") == "system")
    by_start = Window.partitionBy("conv_id").orderBy("start")
    opening = by_start.rowsBetween(Window.unboundedPreceding, 0)
    system_cost = F.first(F.when(is_system, F.col("cost")).otherwise(0)).over(opening)
    room = F.greatest(F.lit(budget - history) - system_cost, F.lit(1))
    stride = F.floor(F.col("start") / F.col("room"))
    # A turn that reaches into the next stride stands alone, so the others of its stride fit the room.
    span = stride * 2 + (F.col("end") > (stride + 1) * F.col("room")).cast("int")
    before = F.collect_list(F.when(~is_system, F.col("formatted"))).over(by_start.rangeBetween(-history, -1))
    spans = marked.withColumns(
        {"room": room, "system": F.first(F.when(is_system, F.col("formatted"))).over(opening), "before": before}
    ).withColumn("span", span)
    in_span = Window.partitionBy("conv_id", "span").orderBy("index")
    first = F.row_number().over(in_span) == 1
    nothing = F.array().cast("array<string>")
    system = F.when(F.col("system").isNull(), nothing).otherwise(F.array("system"))
    repeated = F.when(first & (F.col("index") > 1), F.concat(system, "before")).otherwise(nothing)
    placed = (
        spans.withColumn("repeated", repeated)
        .withColumn("piece", F.concat(F.array_join("repeated", ""), "formatted"))
        .withColumn("until", F.sum(F.length("piece")).over(in_span.rowsBetween(Window.unboundedPreceding, 0)))
    )
    start = (F.col("until") - len(END) - F.length("body") + 1).cast("int")
    target = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("body").alias("length")))
    windows = placed.groupBy("conv_id", "span").agg(
        F.array_sort(F.collect_list(F.struct("index", "piece", target.alias("target")))).alias("turns"),
        F.sum(F.size("repeated")).cast("int").alias("context_turns"),
    )
    return windows.select(
        "conv_id",
        F.col("span").alias("window"),
        F.array_join("turns.piece", "").alias("text"),
        "context_turns",
        F.filter("turns.target", lambda t: t.isNotNull()).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """The windows with the columns turns (their new ones) and learned (texts under the loss mask), unescaped."""
    marked = F.slice(F.split("text", r"<\|end\|>"), F.col("context_turns") + 1, F.size(F.split("text", r"<\|end\|>")))
    turns = F.transform(
        F.filter(marked, lambda t: t != ""),
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len(ROLE) + 1, F.length(t)), TEXT, 1)).alias("role"),
            unescape(F.substring_index(t, TEXT, -1)).alias("text"),
        ),
    )
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"], s["length"])))
    return windows.withColumns({"turns": turns, "learned": learned})


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold of each conversation, as counts and checksums to compare with the source.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)
    The first checksum is of each turn's role and text, both followed by a line
    break, the second of all texts under the loss mask. A checksum needs a
    conversation's text in one row.
    """
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    per_window = read_windows(windows).select(
        "conv_id",
        "window",
        F.size("turns").alias("n"),
        F.length("text").alias("size"),
        F.array_join(said, "").alias("said"),
        F.array_join("learned", "").alias("learned"),
    )
    whole = per_window.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("window", "said", "learned"))).alias("parts"),
        F.sum("size").alias("formatted_chars"),
    )
    said, learned = F.array_join("parts.said", ""), F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
