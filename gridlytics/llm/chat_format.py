"""Training text from event logs of conversations.

A log holds messages, streamed deltas that extend them, edits that replace them and regenerations
that start an answer anew. Each conversation is rebuilt by folding its events in order, then rendered
with a template whose control strings can't occur inside a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|turn|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Break up every ``<|`` so that no control string is left; backslashes are doubled to keep it reversible."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\/"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\/"), F.lit("\n")))


def fold(events: DataFrame) -> DataFrame:
    """Final turns of each conversation from ``events`` (conv_id, seq, kind, message, role, text).

    ``kind`` is message, delta, edit or regenerate, and ``message`` names the message that the event
    belongs to. A message reads as the texts since its last start, edit or regeneration, joined in
    order of ``seq``. Messages that only have starts are kept once per start, so repeated rows are
    repeated turns. Null texts and roles are empty; ties in ``seq`` go by role and text. Returns
    (conv_id, turns), with turns as an array of (seq, role, text).
    """
    event = F.struct("seq", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    starts = F.coalesce("kind", F.lit("message")) != "delta"
    changed = F.coalesce("kind", F.lit("message")) != "message"
    messages = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(event)).alias("events"), F.max(F.when(starts, F.col("seq"))).alias("since"),
        F.max(changed).alias("changed"))
    current = F.filter("events", lambda e: F.col("since").isNull() | (e.seq >= F.col("since")))
    one = F.array(F.struct(
        F.col("events")[0].seq.alias("seq"), F.array_max(F.transform("events", lambda e: e.role)).alias("role"),
        F.array_join(F.transform(current, lambda e: e.text), "").alias("text")))
    return messages.withColumn("folded", F.when(F.col("changed"), one).otherwise(F.col("events"))).groupBy("conv_id").agg(
        F.array_sort(F.flatten(F.collect_list("folded"))).alias("turns"))


def render(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Write each conversation (conv_id, turns) in the chat template.

    Returns (conv_id, formatted, segments). The segments, joined, are the formatted text; those with
    ``loss`` are the turns of ``learned_role``, without any markup, on which a model is to be trained.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = lambda t: F.array(
        segment(F.concat(F.lit(BEGIN), _escape_role(t.role), F.lit("\n")), F.lit(False)),
        segment(escape(t.text), t.role == learned_role), segment(F.lit(END), F.lit(False)))
    segments = conversations.select("conv_id", F.flatten(F.transform("turns", turn)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"), "segments")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, "<\\|end\\|>\n")
    body = lambda part: F.substr(part, F.lit(len(BEGIN) + 1))
    role = lambda part: F.substring_index(body(part), "\n", 1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.struct(
        _unescape_role(role(p)).alias("role"), unescape(F.substr(body(p), F.length(role(p)) + 2)).alias("text")))


def digests(rendered: DataFrame) -> DataFrame:
    """Counts and checksums of rendered conversations, read back from the formatted text and its loss mask."""
    read = rendered.select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
