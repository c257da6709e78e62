"""Quality rules: word and repetition limits, and how well a public vocabulary fits the text.

A vocabulary learned from ordinary text cuts ordinary prose into few, long and varied tokens. Text
that is not prose (symbol runs, shouting, tables, encoded data) needs more tokens for each
character, falls back to single bytes, or keeps repeating a few tokens. Each language has its own
usual range of these measures, found from the medians of its sources, and documents far outside it
are rejected. Fixed limits for each kind of script hold besides, however few documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardinal.llm.encoders import encoder, tokenizer_path
from cardinal.llm.texts import Texts, mix, slices
from cardinal.session import materialize
from cardinal.sources.tables import read_table

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of the words
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
LEAST_TOKENS = 100  # shorter texts vary too much for a language's range to rest on them
PEERS = 50  # documents from which a language's own range counts for more than the limits of its script
STEADY_TOKENS = 300  # shorter texts may lie further outside, by the root of how much shorter they are
SPREADS = 2.0  # how far below its language a text must be in two measures
USUAL_TOKENS = 600  # texts that spreads are measured for; shorter ones vary more
LEAST_SPREAD = {"chars_per_token": 0.03, "variety": 0.008}
LOW_CHARS = 0.25  # how far below the middle, as a share of it, characters per token alone may be
MOST_CHARS = 7.0  # characters per token that prose of no language reaches
VARIETY = (0.12, 0.2)  # how far below and above the middle variety alone may be
MOST_BYTES = 0.5  # share of byte-fallback tokens above the language's upper quartile
PLAIN = 0.9  # share of ASCII characters from which a text counts as plain Latin script
#: Characters per token to measure from in plain Latin script and in others, whose characters may take three bytes each.
SCRIPT_CHARS = (2.13, 0.4)
ANY_VARIETY = (0.85, 1.45)  # for languages without a range of their own

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
_SCHEMA = ", ".join(["doc_id long, lang string, source string, n_plain long, n_tokens long", *(f"{c} long" for c in COUNTS),
                     *(f"{c} double" for c in MEASURES)])


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its text has it more than once, and whether it came before."""
    own = mix(keys ^ mix(owner.astype(np.uint64)))
    _, first, inverse, counts = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, first[inverse] != np.arange(len(keys))


def _counts(texts: Texts) -> list[np.ndarray]:
    n_words = np.diff(texts.first)
    starts_char = (texts.data & 0xC0) != 0x80
    hashed, fits = texts.windows(WINDOW, fold=False)
    owner = np.repeat(np.arange(texts.count), n_words)
    at = np.flatnonzero(fits)
    again = at[_repeats(hashed[at], owner[at])[0]]
    covered = np.zeros(len(hashed) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    repeated = np.bincount(owner, np.cumsum(covered[:-1]) > 0, texts.count).astype(np.int64)

    cuts = np.flatnonzero(texts.data == 10)
    begins = np.concatenate((texts.bounds[:-1], cuts + 1))
    ends = np.concatenate((texts.bounds[1:], cuts))
    order = np.argsort(begins, kind="stable")  # a text's first line comes before a line that begins there
    begins = begins[order]
    ends = np.sort(ends)
    full = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, begins)
    begins, ends = begins[full], ends[full]
    line_owner = np.searchsorted(texts.bounds, begins, "right") - 1
    seen = _repeats(texts.hashes(begins, ends, fold=False), line_owner)[1]
    lines = np.bincount(line_owner, seen, texts.count).astype(np.int64)
    return [n_words, texts.per_text(starts_char & texts.inside), texts.per_text(_SYMBOL[texts.data]), lines, repeated]


@lru_cache(maxsize=1)
def _fallback_pieces(vocabulary: str) -> np.ndarray:
    """Which ids of a vocabulary stand for single bytes of characters that it does not have."""
    model, size = encoder(vocabulary).model, encoder(vocabulary).size
    return np.array(model.is_byte(list(range(size)))) if hasattr(model, "is_byte") else np.zeros(size, bool)


def _measures(texts: Texts, word_chars: np.ndarray, vocabulary: str) -> list[np.ndarray]:
    ids, bounds = encoder(vocabulary).encode(texts)
    tokens = np.diff(bounds)
    some = np.maximum(tokens, 1)
    owner = np.repeat(np.arange(texts.count), tokens)
    fallback = np.bincount(owner, _fallback_pieces(vocabulary)[ids], texts.count)
    kinds, uses = np.unique(owner.astype(np.int64) << 32 | ids, return_counts=True)
    spread = np.bincount(kinds >> 32, uses * np.log2(uses), texts.count)
    entropy = np.log2(some) - spread / some
    return [tokens, word_chars / some, fallback / some, entropy / np.maximum(np.log2(some), 1)]


def _rows(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            counts = _counts(texts)
            tokens, *measures = _measures(texts, counts[1], vocabulary)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c)[first:first + texts.count] for c in ("doc_id", "lang", "source")),
                 *map(pa.array, [texts.per_text(texts.inside & (texts.data < 128)), tokens, *counts, *measures])],
                ["doc_id", "lang", "source", "n_plain", "n_tokens", *COUNTS, *MEASURES])
    encoder.cache_clear()  # the worker's next task may be of another kind and need the memory


def _ranges(measured: DataFrame) -> DataFrame:
    """The quartiles and spread of each measure in each language, in which every source counts once.

    A source gives its median and the distance of its quartiles. The middle is the median of the sources'
    medians, and the spread is that inside a usual source or that between sources, whichever is larger.
    """
    quartiles = F.array(*map(F.lit, (0.25, 0.5, 0.75)))
    names = ("chars_per_token", "variety", "byte_share")
    sources = measured.where(F.col("n_tokens") >= LEAST_TOKENS).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("peers"), *(F.percentile_approx(m, quartiles, 1000).alias(m) for m in names))
    ranges = sources.groupBy("lang").agg(
        F.sum("peers").alias("peers"), F.percentile_approx(F.col("byte_share")[2], 0.5, 1000).alias("usual_bytes"),
        *(F.percentile_approx(F.col(m)[1], quartiles, 1000).alias(f"{m}_medians") for m in names[:2]),
        *(F.percentile_approx(F.col(m)[2] - F.col(m)[0], 0.5, 1000).alias(f"{m}_inside") for m in names[:2]))
    return ranges.select(
        "lang", "peers", "usual_bytes", *(F.col(f"{m}_medians")[1].alias(f"usual_{m}") for m in names[:2]),
        *(F.greatest(F.col(f"{m}_inside") / 1.35, (F.col(f"{m}_medians")[2] - F.col(f"{m}_medians")[0]) / 1.35,
                     F.lit(LEAST_SPREAD[m])).alias(f"{m}_spread") for m in names[:2]))


def quality_rules(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The word counts, vocabulary measures and verdict of every row of ``docs(doc_id, text, lang)``.

    ``base_failed``: fewer than 10 words, or more than 20 % of the words lie in five-word windows that
    occur again in the text. ``kept``: not ``base_failed`` and not far outside what is usual for prose.

    A text is far outside if its characters per token lie a quarter below the middle of its language (a
    null language is one of its own) or of its script; if its variety, the token entropy freed from the
    text's length, is far from the middle on either side; if both lie a little below; or if most of it
    falls back to single bytes unlike its language. Short texts have wider limits. The fewer texts of 100 tokens a
    language has, the more the limits of its script count instead of its own: half with 50 texts, wholly with
    none. With a ``source`` column, no single source among several sets what is usual.

    A null or empty text has no words and fails. Repeated rows are judged alike; other columns are
    ignored; an empty table gives no rows.
    """
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit("")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(source, F.lit("")).alias("source"))
    tokens = F.greatest("n_tokens", F.lit(1))
    # The entropy's share of its maximum falls by about 0.05 each time a text doubles.
    measured = materialize(rows.mapInArrow(lambda b: _rows(b, vocabulary), _SCHEMA), "quality") \
        .withColumn("variety", F.col("token_entropy") + 0.05 * F.log2(tokens))
    failed = (F.col("n_words") < LEAST_WORDS) | \
        (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))

    room = F.greatest(F.lit(1.0), F.sqrt(STEADY_TOKENS / tokens))
    wider = F.greatest(F.lit(1.0), F.pow(USUAL_TOKENS / tokens, F.lit(0.75)))
    chars, variety = F.col("chars_per_token"), F.col("variety")
    script = F.when(F.col("n_plain") >= PLAIN * F.col("word_chars"), SCRIPT_CHARS[0]).otherwise(SCRIPT_CHARS[1])
    known = F.coalesce(F.col("peers") / (F.col("peers") + PEERS), F.lit(0.0))

    def blended(usual, fixed):
        return fixed + known * F.coalesce(usual - fixed, F.lit(0.0))

    middle = blended(F.greatest("usual_chars_per_token", script), script)
    lowest = blended(F.col("usual_variety") - VARIETY[0] * room, ANY_VARIETY[0] - VARIETY[0] * (room - 1))
    highest = blended(F.col("usual_variety") + VARIETY[1] * room, ANY_VARIETY[1] + VARIETY[1] * (room - 1))

    def low(measure: str):
        """Below the language's range, which is the wider the less is known of it."""
        return known * (F.col(f"usual_{measure}") - F.col(measure)) > SPREADS * wider * F.col(f"{measure}_spread")

    odd = (chars < middle * (1 - LOW_CHARS * room)) | (chars > MOST_CHARS) | (variety < lowest) | (variety > highest) | \
        F.coalesce(low("chars_per_token") & low("variety"), F.lit(False)) | \
        F.coalesce(known * (F.col("byte_share") - F.col("usual_bytes")) > MOST_BYTES, F.lit(False))
    return measured.join(materialize(_ranges(measured.where(~failed)), "quality"), "lang", "left").select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & ~odd).alias("kept"), "n_tokens", *MEASURES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality_rules(read_table(spark, root, "documents"), tokenizer_path("piece_bpe_32k.model"))
