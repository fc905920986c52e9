"""Renders multi-party dialogues for training, once from the view of each participant.

In each rendering one speaker is the assistant, whose turns the model learns,
and the others are users with names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns that one sample holds; longer dialogues go on in the next part.
TURNS = 256


def _clean(text: Column) -> Column:
    """Text that can't be read as a marker of the format."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
                 fixed: tuple[str, ...] = ("system",), turns_per_part: int = TURNS) -> DataFrame:
    """One row for each participant and part of a dialogue: ``conversation``,
    ``part``, ``assistant`` (the participant), ``prompt`` (the rendered turns)
    and ``learned`` (the spans of characters, from 0, that count for the loss).

    Turns look like ``<|user|>name`` or ``<|assistant|>``, a new line, the text
    and ``<|end|>``.  The loss covers the assistant's texts with their end
    markers.  Speakers in ``fixed`` keep their own marker in every rendering and
    don't become the assistant.  A turn without a speaker is an unnamed user's;
    a null text is empty.  Numbered rows that are equal in all four columns are
    rendered once, unnumbered ones as often as they occur; turns with equal
    numbers stand in the order of speaker and text, and unnumbered ones first, in
    part 0.  A dialogue in which nobody takes part has
    no row.  Part n holds the turns numbered from n * ``turns_per_part`` on, so a
    very long dialogue is spread over many rows and tasks.  Later parts begin with
    the turns of ``fixed`` speakers that open the dialogue.
    """
    said = turns.select(F.col(conversation).alias("talk"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"), F.col(text).alias("text")).groupBy("talk", "turn", "speaker", "text").agg(F.count("*").alias("times"))
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).cast("long")
    times = F.when(F.col("turn").isNull(), F.col("times")).otherwise(1).cast("int").alias("times")
    parts = (said.groupBy("talk", part.alias("part")).agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text", times))).alias("turns"))
             .withColumn("turns", F.flatten(F.transform("turns", lambda t: F.array_repeat(t, t["times"])))))
    is_fixed = lambda t: F.coalesce(t["speaker"].isin(*fixed), F.lit(False))
    # Unnumbered turns of others stand first, but don't tell where the dialogue begins.
    begin = parts.select("talk", "part", F.filter("turns", lambda t: t["turn"].isNotNull() | is_fixed(t)).alias("turns"))
    other = F.array_position(F.transform("turns", is_fixed), F.lit(False)).cast("int")
    opening = F.when(other == 0, F.col("turns")).otherwise(F.slice("turns", F.lit(1), F.greatest(other - 1, F.lit(0))))
    first = begin.groupBy(F.col("talk").alias("opened")).agg(F.min(F.struct("part", opening.alias("turns"))).alias("first"))
    parts = (parts.join(first, F.col("talk").eqNullSafe(F.col("opened")))
             .select("talk", "part", F.when(F.col("part") > F.col("first.part"), F.concat("first.turns", "turns")).otherwise(F.col("turns")).alias("turns")))
    people = turns.select(F.col(conversation).alias("of"), F.col(speaker).alias("assistant")).where(F.col("assistant").isNotNull() & ~F.col("assistant").isin(*fixed)).distinct()

    def rendered(t: Column) -> Column:
        own = t["speaker"].eqNullSafe(F.col("assistant"))
        marker = (F.when(own, "<|assistant|>").when(t["speaker"].isin(*fixed), F.concat(F.lit("<|"), t["speaker"], F.lit("|>")))
                  .otherwise(F.concat(F.lit("<|user|>"), F.translate(_clean(t["speaker"]), "\n", " "))))
        return F.struct(F.concat(marker, F.lit("\n")).alias("head"), F.concat(_clean(t["text"]), F.lit("<|end|>\n")).alias("body"), own.alias("own"))

    def span(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(t["head"])
        stop = start + F.length(t["body"])
        spans = F.when(t["own"], F.concat(done["spans"], F.array(F.struct(start.alias("start"), (stop - 1).alias("stop"))))).otherwise(done["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, stop: int>>)").alias("spans"))
    return (parts.join(people, F.col("talk").eqNullSafe(F.col("of")))
            .select("talk", "part", "assistant", F.transform("turns", rendered).alias("turns"))
            .select(F.col("talk").alias(conversation), "part", "assistant",
                    F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("prompt"),
                    F.aggregate("turns", empty, span)["spans"].alias("learned")))
