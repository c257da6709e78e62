"""Conversations rebuilt from messages that quote each other.

A reply repeats parts of what it answers behind ``>`` marks, one mark for each level of quoting. The
sentences of every quoted level are normalised, hashed and matched with the messages of the same list
that wrote them before. The level quoted directly names the parent; where that message is missing, the
next level names the nearest one that is known. Replies then form trees, and each tree becomes a chat
whose turns come after what they answer, without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardinal.operators.numbering import running, running_total
from cardinal.session import materialize, new_run_dir

QUOTED = r"(?m)^[ \t]*>.*$"
#: A line such as "On Monday, Ana wrote:" right above a quote, in English, German, French or Spanish.
INTRODUCTION = r"(?mi)^[^\n>]*\b(?:wrote|writes|schrieb|schreibt|écrit|escribió|escribe)\b[^\n>]*:[ \t]*\n(?=[ \t]*>)"
TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _sentences(text: Column) -> Column:
    """Hash and length of each sentence, whatever its line breaks, case and marks."""
    plain = F.transform(F.split(text, r"(?<=[.!?:;])\s+"),
                        lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))
    return F.transform(F.filter(plain, lambda s: s != ""),
                       lambda s: F.struct(F.xxhash64(s).alias("sentence"), F.length(s).alias("chars")))


def _quoted_lines(text: Column) -> Column:
    """The quoted lines in order, as ``level, text``."""
    return F.transform(F.regexp_extract_all(text, F.lit(QUOTED), F.lit(0)), lambda line: F.struct(
        F.length(F.translate(F.regexp_extract(line, r"^((?:[ \t]*>)+)", 1), " \t", "")).alias("level"),
        F.regexp_replace(line, r"^(?:[ \t]*>)+", "").alias("text")))


def _by_level(lines: Column) -> Column:
    """The quoted text of each level, as ``level, text``."""
    levels = F.array_distinct(F.transform(lines, lambda line: line["level"]))
    return F.transform(levels, lambda level: F.struct(level.alias("level"), F.array_join(
        F.transform(F.filter(lines, lambda line: line["level"] == level), lambda line: line["text"]), "\n").alias("text")))


def _roots(parents: DataFrame) -> DataFrame:
    """``message_id, conversation, depth`` by following parents, twice as far in every round.

    Only messages that have not reached their conversation's first message take part in a round.
    """
    spark = parents.sparkSession
    current = parents.select("message_id", F.coalesce("parent_id", "message_id").alias("conversation"),
                             F.col("parent_id").isNotNull().cast("int").alias("depth"),
                             F.col("parent_id").isNull().alias("done"))
    while True:
        up = current.select(F.col("message_id").alias("conversation"), F.col("conversation").alias("above"),
                            F.col("depth").alias("more"), F.col("done").alias("found"))
        moved = current.where("not done").drop("done").join(up, "conversation").select(
            "message_id", F.col("above").alias("conversation"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("found").alias("done"))
        left, path = Observation(), new_run_dir(spark, "threads")
        current.where("done").unionByName(moved).observe(left, F.count_if(~F.col("done")).alias("rows")) \
            .write.parquet(path)
        current = spark.read.parquet(path)
        if not left.get["rows"]:
            return current.drop("done")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Turns of all conversations in ``messages(message_id, list_id, sent, role, text)``.

    Returns ``conversation`` (the first message's id), ``position`` (from 0, without gaps),
    ``message_id, parent_id, depth, role, text`` (without quotes) and ``chat`` (the turn as chat markup).

    Each quoted sentence is credited to the last message of the list that wrote it before; the more messages had done
    so, the less it counts. A message's parent is the one with most credit. One that quotes nothing known begins
    a conversation. ``sent`` is any number that grows with time.
    Messages that repeat an id count once; those without an id are left out, since nothing can refer to
    them; a null text is empty, a null role is ``user``, null lists are one list and null times come
    first. Other columns are ignored, and an empty table gives no rows.
    """
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), "\r\n?", "\n")
    own = F.trim(F.regexp_replace(F.regexp_replace(text, INTRODUCTION, ""), r"(?m)^[ \t]*>.*(?:\n|\z)", ""))
    rows = messages.where("message_id is not null").groupBy("message_id").agg(F.min(F.struct(
        F.coalesce(F.col("sent").cast("long"), F.lit(-2**63)).alias("sent"),
        F.coalesce(F.col("list_id").cast("string"), F.lit("")).alias("list_id"),
        F.coalesce(F.col("role").cast("string"), F.lit("user")).alias("role"), text.alias("text"))).alias("m"))
    parsed = materialize(rows.select("message_id", "m.sent", "m.list_id", "m.role", F.col("m.text").alias("text"))
                         .select("message_id", "sent", "list_id", "role", own.alias("text"), _quoted_lines(text).alias("lines")),
                         "threads")

    who = ("list_id", "sent", "message_id")
    written = parsed.select(*who, F.inline(_sentences(F.col("text")))).distinct()
    quoted = parsed.select(*who, F.inline(_by_level(F.col("lines")))).select(*who, "level", F.inline(_sentences(F.col("text"))))
    # The last one who wrote a sentence before it was quoted, and how many had done so.
    uses = quoted.unionByName(written.withColumn("level", F.lit(None).cast("int"))) \
        .withColumn("own", F.col("level").isNull())
    credited = running(uses, ["list_id", "sentence"], ["sent", "message_id", "own"], {
        "source": (F.max, F.when(F.col("own"), F.struct("sent", "message_id"))), "writers": (F.sum, F.col("own").cast("long"))})
    found = credited.where(~F.col("own") & F.col("source").isNotNull()).groupBy("message_id", "level", "source").agg(
        F.sum(F.col("chars") / F.col("writers")).alias("weight"))
    parents = found.groupBy("message_id").agg(
        F.max_by("source", F.struct(-F.col("level"), "weight", "source"))["message_id"].alias("parent_id"))

    linked = materialize(parsed.select("message_id").join(parents, "message_id", "left"), "threads")
    placed = _roots(linked).join(linked, "message_id").join(parsed.select("message_id", "sent"), "message_id")
    turns = running_total(placed, ["conversation"], ["depth", "sent", "message_id"], F.lit(1), "position")
    before, between, after = TURN.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    return turns.drop("sent").join(parsed.select("message_id", "role", "text"), "message_id").select(
        "conversation", "position", "message_id", "parent_id", "depth", "role", "text",
        F.concat(F.lit(before), "role", F.lit(between), "text", F.lit(after)).alias("chat"))
