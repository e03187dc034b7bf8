"""Rebuild chats from their event log and render them for training, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A rendered turn is OPEN, role, SEPARATOR, text, CLOSE.
OPEN, SEPARATOR, CLOSE = "### ", ": ", "</turn>\n"
#: What stands for control strings inside roles and texts; a backslash itself is doubled.
ESCAPES = {"###": "\\h", "</turn>": "\\e", ":": "\\c"}


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column, role: bool = False) -> Column:
    """``text`` without control strings; ``unescape`` undoes it. Colons are escaped in roles only."""
    text = _replace(text, "\\", "\\\\")
    for old, new in ESCAPES.items():
        text = _replace(text, old, new) if role or old != ":" else text
    return text


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""

    def plain(part: Column) -> Column:
        for old, new in ESCAPES.items():
            part = _replace(part, new, old)
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log: conv_id, seq (of the message's first event), role, text.

    ``events`` has conv_id, seq, message (names a message within its conversation),
    event, role and text.  In the order of seq, a ``delta`` adds its text to the message, an
    ``edit`` replaces the text, and ``regenerate`` drops it, so that later deltas
    write a new answer.  The role is that of the first event that has one.  Null texts are empty.
    Events with equal seq are taken by event, then text; repeated ones count each.
    """
    log = F.array_sort(F.collect_list(F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"), "role")))
    restart = F.array_max(F.transform("log", lambda e, i: F.when(e["event"] == "delta", -1).otherwise(i)))
    live = F.filter("log", lambda e, i: (i >= F.col("restart")) & (e["event"] != "regenerate"))
    return (
        events.groupBy("conv_id", "message")
        .agg(log.alias("log"))
        .withColumn("restart", restart)
        .select(
            "conv_id",
            F.get("log", F.lit(0))["seq"].alias("seq"),
            F.coalesce(F.get(F.filter("log", lambda e: e["role"].isNotNull()), F.lit(0))["role"], F.lit("")).alias("role"),
            F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
        )
    )


def render_chats(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One text per conversation of an event log: conv_id, formatted, loss_spans.

    loss_spans holds start (from 1) and length, in characters of ``formatted``, of each text of
    the role ``learn_from``: the parts a model is trained to write.
    """
    head = F.concat(F.lit(OPEN), escape(F.col("role"), role=True), F.lit(SEPARATOR))
    in_order = Window.partitionBy("conv_id").orderBy("seq", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = (
        fold_events(events)
        .select("conv_id", "seq", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
        .withColumn("end", F.sum(F.length("head") + F.length("body") + len(CLOSE)).over(in_order))
        .withColumn("start", F.col("end") - F.length("body") - len(CLOSE) + 1)
    )
    turn = F.struct("end", "start", "role", F.length("body").alias("length"), F.concat("head", "body", F.lit(CLOSE)).alias("piece"))
    spans = F.transform(F.filter("turns", lambda t: t["role"] == learn_from), lambda t: F.struct(t["start"].cast("int").alias("start"), t["length"].alias("length")))
    return (
        turns.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"), spans.alias("loss_spans"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a rendered text holds."""
    parts = F.split(formatted, CLOSE)
    separator = len(SEPARATOR)
    turn = lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(OPEN) + 1, 2**31 - 1), SEPARATOR, 1)).alias("role"),
        unescape(F.substring(part, F.length(F.substring_index(part, SEPARATOR, 1)) + separator + 1, F.length(part))).alias("text"),
    )
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def messages_as_events(conversations: DataFrame) -> DataFrame:
    """The event log of stored turns (conv_id, turn, role, text): each row is a message written at once."""
    return conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.monotonically_increasing_id().alias("message"), F.lit("delta").alias("event"), "role", "text"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Render ``conversations`` (conv_id, turn, role, text) and digest what can be read back.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each turn), loss_chars
    and loss_sha256 (all text under the loss spans), formatted_chars.
    """
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"], s["length"]))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (
        render_chats(messages_as_events(conversations))
        .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
            F.length("loss").cast("bigint").alias("loss_chars"),
            digest(F.col("loss")).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
