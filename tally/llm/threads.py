"""Rebuild discussions from the passages that messages quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.storage import stored


def _passages(lines: Column, level: Column) -> Column:
    """Length and hash of all passages of one level, in lower case with single blanks, whatever their line breaks.

    Passages are all lines of the level together, each run of them between lines of other levels, each paragraph and each line.
    """
    here = F.transform(F.filter(lines, lambda x: x.level == level), lambda x: x.words)
    text = F.array_join(F.transform(lines, lambda x: F.when(x.level == level, x.words).otherwise(F.lit("\0"))), "\n")
    parts = F.concat(F.array(F.array_join(here, " ")), F.split(text, r"\x00"), F.split(text, r"\x00|\n\s*\n"), here)
    words = F.transform(parts, lambda x: F.trim(F.regexp_replace(F.lower(x), r"\s+", " ")))
    return F.transform(F.array_distinct(F.filter(words, lambda x: x != "")), lambda x: F.struct(F.length(x).alias("n"), F.sha2(x, 256).alias("hash")))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages in reply order without their quotations.

    ``messages`` has ``conv_id``, ``turn`` (order of sending), ``role`` and ``text``. A line that opens with ``>`` quotes; each
    further ``>``, with or without a blank between, is one level deeper. The first level with words is the quoted
    message itself, and deeper levels are what that one had quoted. It may be quoted whole or in part, and answered in
    between: each passage of that level is looked up among the texts, paragraphs and lines of the earlier messages of the
    conversation; of several with the same words, the last before it counts. A message replies to the one that most of
    its quoted text comes from, and to the later one of equals.

    Returns ``conv_id``, ``turn``, ``role``, ``text`` (own lines only), ``n_levels`` (deepest quotation), ``reply_to`` (turn of
    the quoted message, null if none is found), ``thread`` (turn of the message that the chain of replies began with)
    and ``depth`` (replies between that one and this), sorted by conversation, thread, depth and turn. Null texts read as
    empty; messages without words of their own are quoted by no one. Rows without ``conv_id`` or ``turn`` keep their
    place with no links; rows that repeat a turn are each kept and share its links. Other columns are ignored.
    """
    lines = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    mark = r"^\s*((?:>\s?)*)"
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, mark, 1), "[^>]", ""))
    parsed = messages.select(
        "conv_id", "turn", "role",
        F.transform(lines, lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, mark, "").alias("words"), x.alias("line"))).alias("lines"))
    own = F.transform(F.filter("lines", lambda x: x.level == 0), lambda x: x.line)
    first_level = F.array_min(F.transform(F.filter("lines", lambda x: (x.level > 0) & x.words.rlike(r"\S")), lambda x: x.level))
    read = stored(parsed.select(
        "conv_id", "turn", "role", F.trim(F.array_join(own, "\n")).alias("text"),
        F.array_max(F.transform("lines", lambda x: x.level)).alias("n_levels"), _passages(F.col("lines"), F.lit(0)).alias("said"),
        _passages(F.col("lines"), first_level).alias("asked")), "messages")

    said = read.select("conv_id", F.explode("said").alias("quoted"), F.col("turn").alias("reply_to")).distinct()
    counts = said.groupBy("conv_id", "quoted").agg(F.min("reply_to").alias("first"), F.count("*").alias("n"))
    asked = read.where("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", F.explode("asked").alias("quoted"), "turn").distinct()
    single = asked.join(counts.where("n = 1"), ["conv_id", "quoted"]).where("first < turn").select("conv_id", "quoted", "turn", F.col("first").alias("reply_to"))
    several = _last_before(asked.join(counts.where("n > 1"), ["conv_id", "quoted"], "left_semi"), said)
    links = (single.union(several).groupBy("conv_id", "turn", "reply_to").agg(F.sum("quoted.n").alias("n"))
             .groupBy("conv_id", "turn").agg(F.max(F.struct("n", "reply_to")).alias("most")).select("conv_id", "turn", "most.reply_to"))

    state = stored(read.select("conv_id", "turn").where("conv_id IS NOT NULL AND turn IS NOT NULL").distinct()
                   .join(links, ["conv_id", "turn"], "left")
                   .select("conv_id", "turn", "reply_to", F.coalesce("reply_to", "turn").alias("thread"),
                           F.col("reply_to").isNotNull().cast("long").alias("depth"), F.col("reply_to").isNull().alias("settled")), "threads")
    # Each round doubles how far back a message looks; those that have found the start of their thread take no further part.
    while not state.where("NOT settled").isEmpty():
        above = state.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"), F.col("settled").alias("found"))
        moved = state.where("NOT settled").join(above, ["conv_id", "thread"]).select(
            "conv_id", "turn", "reply_to", F.col("higher").alias("thread"), F.col("depth") + F.col("more"), F.col("found"))
        state = stored(state.where("settled").union(moved), "threads")
    return (read.join(state, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", "text", "n_levels", "reply_to", "thread", "depth")
            .orderBy("conv_id", "thread", "depth", "turn"))


def _last_before(asked: DataFrame, said: DataFrame, width: int = 1024) -> DataFrame:
    """For each asked turn the last earlier turn with the same words.

    Turns are looked up in blocks of ``width``: in their own block first, and else the last turn of the nearest block before,
    so that words said thousands of times in one conversation are never paired with each other all over.
    """
    key = ["conv_id", "quoted"]
    block = lambda c: F.floor(F.col(c) / width)
    spoken = said.join(asked.select(*key).distinct(), key, "left_semi").withColumn("block", block("reply_to"))
    events = (asked.select(*key, "turn", block("turn").alias("block"), F.lit(True).alias("asks"))
              .union(spoken.select(*key, "reply_to", "block", F.lit(False))))
    inside = Window.partitionBy(*key, "block").orderBy("turn", F.desc("asks")).rowsBetween(Window.unboundedPreceding, 0)
    near = events.withColumn("near", F.max(F.when(~F.col("asks"), F.col("turn"))).over(inside)).where("asks")
    ends = spoken.groupBy(*key, "block").agg(F.max("reply_to").alias("end"))
    blocks = (near.select(*key, "block").distinct().join(ends, [*key, "block"], "full"))
    before = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.withColumn("far", F.max("end").over(before)).select(*key, "block", "far")
    return (near.join(earlier, [*key, "block"]).select(*key, "turn", F.coalesce("near", "far").alias("reply_to"))
            .where("reply_to IS NOT NULL"))
