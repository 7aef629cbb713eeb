"""Training texts from chat logs: fold events into final messages, then render them with a loss mask.

A log is a stream of events per conversation. ``delta`` adds text to a turn,
``edit`` replaces a turn's text, and ``regenerate`` clears a turn and everything
after it. Everything is DataFrame work, with one shuffle by conversation.

In the rendered text a turn is ``<turn ROLE>``, a line break, its text and
``</turn>`` with a line break. Texts that contain ``<turn`` or ``</turn`` get one
more backslash before ``turn``, which reading back removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?\\*)(turn)", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?\\*)\\(turn)", r"$1$2")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit(">"), F.lit("\\g"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\g"), F.lit(">")), F.lit("\\b"), F.lit("\\"))


def fold_events(log: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: the final messages of a log.

    ``log`` holds ``conv_id, seq, turn, kind, role, text``. Events apply in order
    of ``seq``; those of equal ``seq`` in order of kind, role and text, so that an
    edit replaces a delta of its own ``seq``. Repeated events apply once. A turn's
    role is the last one that any of its events names. Null texts and roles are
    empty. Turns whose events were all cleared are left out.
    """
    is_reset = F.col("kind").isin("edit", "regenerate")
    event = F.struct("seq", "kind", "role", "text")
    turns = (log.repartition("conv_id").groupBy("conv_id", "turn")
             .agg(F.sort_array(F.collect_set(event)).alias("events"),
                  F.max(F.when(is_reset, event)).alias("reset"),
                  F.max(F.when(F.col("kind") == "regenerate", event)).alias("cleared")))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    live = F.filter("events", lambda e: (F.col("reset").isNull() | (e >= F.col("reset")))
                    & (F.col("gone").isNull() | (e > F.col("gone"))))
    named = F.filter("events", lambda e: e["role"].isNotNull())
    return (turns.withColumn("gone", F.max("cleared").over(earlier)).withColumn("live", live).where(F.size("live") > 0)
            .select("conv_id", "turn", F.coalesce(F.try_element_at(named, F.lit(-1))["role"], F.lit("")).alias("role"),
                    F.array_join(F.transform("live", lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text")))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id, segments``: one row per conversation, its turns in order.

    ``segments`` is an array of ``text, loss``. The texts joined together are the
    formatted conversation; ``loss`` marks what the model should learn, which is
    the text of ``learned_role`` without the marks around it.
    """
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = lambda m: F.array(part(F.concat(F.lit("<turn "), _escape_role(m["role"]), F.lit(">\n")), F.lit(False)),
                             part(escape(m["text"]), m["role"] == learned_role),
                             part(F.lit(TURN_END), F.lit(False)))
    return (messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", turn)).alias("segments")))


def formatted(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was in the log."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """``array<struct<role, text>>`` read back from a formatted conversation."""
    pieces = F.split(text, TURN_END)
    head = lambda p: F.substring_index(p, ">\n", 1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(
        _unescape_role(F.substr(head(p), F.lit(len("<turn ") + 1))).alias("role"),
        unescape(F.substr(p, F.length(head(p)) + 3)).alias("text")))
