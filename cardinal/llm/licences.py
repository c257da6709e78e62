"""Licence notices in documents, found through their rarest words and where these stand.

An index holds a few words of each notice: those that fewest documents have, and where each stands in the
notice. Only these words are looked up, so common ones never leave their document. A word at place p that
stands at t in a notice proposes that the notice begins at p - t; proposals of several words for the same
place add up. The rarest word of a notice's key phrase is always in the index, and the phrase must stand
around it in full, so no place of a phrase is missed.
"""

from __future__ import annotations

import re
import string
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardinal.session import materialize
from cardinal.sources.tables import read_table

#: Lines of a label and a notice with its key phrase in brackets; the phrases of the first three are also counted.
NOTICES = Path(__file__).with_name("licence_notices.txt")
BASE = 3
RAREST = 8  # words of each notice that are looked up
LEAST_SHARE = 0.6  # of the weight of a notice's rarest words, for labels beyond the counted phrases
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> list[str]:
    return re.sub(BREAKS, " ", text.lower()).split()


def notice_words() -> list[tuple]:
    """A row for each word of each notice: word, notice, label, place from the key phrase on, key phrase."""
    rows = []
    for number, line in enumerate(NOTICES.read_text(encoding="utf-8").splitlines()):
        label, notice = line.split(": ", 1)
        before, phrase, after = map(_words, re.split(r"[\[\]]", notice))
        rows += [(word, number, label, place - len(before), phrase)
                 for place, word in enumerate(before + phrase + after)]
    return rows


def rare_word_index(words: DataFrame, uses: DataFrame, documents: int) -> DataFrame:
    """The rarest words of each notice, with their weight and that of all its indexed words together.

    ``uses(word, count)`` tells how many of the ``documents`` have a word; words that none has are left out.
    ``anchor`` marks the rarest word of the key phrase, which is always there.
    """
    in_phrase = F.col("place").between(0, F.size("phrase") - 1)
    rarest = (F.desc("weight"), "place")
    return words.join(uses, "word").withColumn("weight", F.log((F.lit(documents) + 1) / F.col("count")) + 0.01) \
        .withColumn("rarity", F.row_number().over(Window.partitionBy("notice").orderBy(*rarest))) \
        .withColumn("in_phrase", in_phrase) \
        .withColumn("anchor", F.col("in_phrase") & (F.row_number().over(
            Window.partitionBy("notice", "in_phrase").orderBy(*rarest)) == 1)) \
        .where((F.col("rarity") <= RAREST) | F.col("anchor")) \
        .withColumn("whole", F.sum("weight").over(Window.partitionBy("notice"))) \
        .select("word", "notice", "label", "place", "phrase", "anchor", "weight", "whole")


def licence_scan(docs: DataFrame) -> DataFrame:
    """Words, licence phrases and licence labels of every row of ``docs(doc_id, text)``.

    Words are runs of digits, letters (A-Z folded) and characters beyond ASCII. ``n_base`` counts the
    places of the phrases "under the mit license", "apache license version 2" and "cc by nc",
    ``first_word`` and ``last_word`` are the smallest and largest place (null if none), ``base_labels``
    their labels and ``labels`` those of all notices, sorted and joined by commas. ``score`` is the share
    of the best notice's rare words, by weight, that was found in place, and 0 without any notice.

    A null text counts as empty. Rows that repeat a ``doc_id`` are scanned separately; other columns are
    ignored; an empty table gives no rows.
    """
    spark, rows = docs.sparkSession, notice_words()
    index = spark.createDataFrame(rows, "word string, notice int, label string, place int, phrase array<string>")
    phrases = sorted({tuple(phrase) for *_, phrase in rows})
    vocabulary = F.array(*(F.lit(w) for w in sorted({row[0] for row in rows})))
    lowered = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), string.ascii_uppercase,
                          string.ascii_lowercase)
    words = F.split(F.trim(F.regexp_replace(lowered, BREAKS, " ")), " ")
    complete = reduce(or_, (F.size(F.array_except(F.array(*map(F.lit, sorted(set(p)))), "known")) == 0
                            for p in phrases))
    scanned = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))
        .withColumn("known", F.array_intersect("words", vocabulary))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "known",
                F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
                F.when(complete, F.col("words")).alias("words")), "licences")

    uses = scanned.select(F.explode("known").alias("word")).groupBy("word").count()
    postings = materialize(rare_word_index(index, uses, scanned.count()), "licences")
    looked_up = postings.collect()  # a few words of each notice, however many documents there are
    anchors = F.array(*(F.struct(F.lit(r.notice).alias("notice"), F.lit(r.word).alias("word"), F.lit(r.place).alias("place"),
                                 F.array(*map(F.lit, r.phrase)).alias("phrase")) for r in looked_up if r.anchor)) \
        .cast("array<struct<notice: int, word: string, place: int, phrase: array<string>>>")

    def standing(at: Column, word: Column) -> Column:
        """The notices whose key phrase stands around this place, of which the word is the rarest."""
        return F.transform(F.filter(anchors, lambda a: (a.word == word) & (at >= a.place) & (
            F.slice("words", F.greatest(at - a.place, F.lit(0)) + 1, F.size(a.phrase)) == a.phrase)), lambda a: a.notice)

    every = F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    places = F.filter(every, lambda p: p.word.isin(sorted({r.word for r in looked_up})))
    places = F.transform(places, lambda p: F.struct(p.at.alias("at"), p.word.alias("word"),
                                                    standing(p.at, p.word).alias("standing")))
    notices = scanned.where("words is not null").select("row", F.inline(places)).join(F.broadcast(postings), "word") \
        .select("row", "notice", "label", (F.col("at") - F.col("place")).alias("start"), "whole", "weight",
                (F.col("anchor") & F.array_contains("standing", F.col("notice"))).alias("stands")) \
        .groupBy("row", "notice", "label", "start", "whole") \
        .agg(F.bool_or("stands").alias("stands"), F.sum("weight").alias("weight")).where("stands") \
        .withColumn("share", F.round(F.col("weight") / F.col("whole"), 6))
    base = F.col("notice") < BASE
    labelled = notices.where(base | (F.col("share") >= LEAST_SHARE)).groupBy("row").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"),
        F.max("share").alias("score"))

    def joined(labels: str) -> Column:
        return F.coalesce(F.concat_ws(",", F.array_sort(labels)), F.lit("")).alias(labels)

    return scanned.select("row", "doc_id", "n_words").join(labelled, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        joined("base_labels"), joined("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of all documents."""
    return licence_scan(read_table(spark, root, "documents"))
