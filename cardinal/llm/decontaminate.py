"""Benchmark passages inside documents, exact or with a few edits.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
``m + 1 - q - k * q`` of its q-grams with the text (fewer if it repeats some), all on k + 1 neighbouring diagonals (text position
minus passage position). Shared q-grams are counted in overlapping bands of twice that width, so one
band holds the whole occurrence; only bands that reach the bound are aligned, within the band.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardinal.llm.texts import mix
from cardinal.sources.tables import read_table

Q = 8
EDITS = 0.08  # of the passage's characters
SHORT = 30  # characters; shorter passages count only as they stand, between word boundaries
BLOCK_CHARS = 2_000_000  # of benchmark text that is searched for in one pass over the documents
_STEPS = np.random.Generator(np.random.PCG64(3)).integers(1, 2**63, Q, dtype=np.uint64) | np.uint64(1)


def normalised(text: str) -> np.ndarray:
    """Code points with A-Z folded and each white-space character as a space; positions stay."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").copy()
    points[(points >= 65) & (points <= 90)] += 32
    points[(points >= 9) & (points <= 13) | (points == 160)] = 32
    return points


def _text(points: np.ndarray) -> str:
    return points.tobytes().decode("utf-32-le", "replace")


def _grams(points: np.ndarray) -> np.ndarray:
    size = len(points) - Q + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    wide, total = points.astype(np.uint64), np.zeros(size, np.uint64)
    for k in range(Q):
        total += wide[k:k + size] * _STEPS[k]
    return mix(total)


def align(passage: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into some stretch of the text, and where that stretch ends.

    Only cells up to ``width`` off the diagonals that the text's length allows are filled.
    """
    span = len(text) - len(passage) + 2 * width + 1
    far = len(passage) + len(text)
    slots = np.arange(span)
    row = np.where((slots - width >= 0) & (slots - width <= len(text)), 0, far)
    for i in range(1, len(passage) + 1):
        at = slots + i - width  # text characters used up in each slot
        inside = (at >= 1) & (at <= len(text))
        differs = np.ones(span, np.int64)
        differs[inside] = text[at[inside] - 1] != passage[i - 1]
        best = np.where(inside, row + differs, far)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        best = np.minimum.accumulate(best - slots) + slots
        row = np.where((at >= 0) & (at <= len(text)), best, far)
    end = int(row.argmin())
    return int(row[end]), end + len(passage) - width


class Passages:
    """A block of benchmark passages with an index of their q-grams."""

    def __init__(self, items: Sequence[tuple[int, str]]):
        read = [(i, normalised(t)) for i, t in items]
        self.short = ahocorasick.Automaton()
        for text, same in itertools.groupby(sorted((_text(p).strip(), i) for i, p in read if len(p) < SHORT), lambda row: row[0]):
            if any(map(str.isalnum, text)):
                self.short.add_word(text, (len(text), [i for _, i in same]))
        self.short.make_automaton()
        kept = [(i, points) for i, points in read if len(points) >= SHORT]
        self.items, self.points = [i for i, _ in kept], [p for _, p in kept]
        lengths = np.array([len(p) for p in self.points], np.int64)
        self.edits = (lengths * EDITS).astype(np.int64)
        # A q-gram that a passage repeats counts once, at its first place, or repetitive texts would match it everywhere.
        distinct = [np.unique(_grams(p), return_index=True) for p in self.points]
        sizes = np.array([len(grams) for grams, _ in distinct], np.int64)
        self.least = np.maximum(sizes - self.edits * Q, 1)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        every, place = map(np.concatenate, zip(*distinct)) if distinct else (np.empty(0, np.uint64), np.empty(0, np.int64))
        order = np.argsort(every, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.uses = np.unique(every[order], return_index=True, return_counts=True)
        self.shift = np.uint64(64 - max(16, (16 * len(every)).bit_length()))
        self.maybe = np.zeros(1 << (64 - int(self.shift)), bool)
        self.maybe[self.grams >> self.shift] = True

    def search(self, points: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Passages in a text: item id, start, end and edits."""
        if len(self.short):
            text = _text(points)
            for last, (length, items) in self.short.iter(text):
                start, end = last + 1 - length, last + 1
                if not (text[start - 1:start].isalnum() and text[start].isalnum()) and not (text[last].isalnum() and text[end:end + 1].isalnum()):
                    yield from ((item, start, end, 0) for item in items)
        yield from ((self.items[item], *place) for item, *place in self._long(points))

    def _long(self, points: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        grams = _grams(points)
        at = np.flatnonzero(self.maybe[grams >> self.shift])
        entry = np.minimum(np.searchsorted(self.grams, grams[at]), max(len(self.grams) - 1, 0))
        same = self.grams[entry] == grams[at] if len(self.grams) else np.zeros(0, bool)
        at, entry = at[same[:len(at)]], entry[same[:len(at)]]
        uses = self.uses[entry]
        posting = np.repeat(self.first[entry] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        owner = self.owner[posting]
        diagonal = np.repeat(at, uses) - self.place[posting] + (1 << 20)
        step = self.edits[owner] + 1
        for shift in (0, 1):
            band = (diagonal + shift * step) // (2 * step)
            keys, counts = np.unique(owner << 40 | band, return_counts=True)
            for key in keys[counts >= self.least[keys >> 40]]:
                item, band_at = int(key >> 40), int(key & (1 << 40) - 1)
                width = int(self.edits[item]) + 1
                low = (2 * band_at - shift) * width - (1 << 20)
                yield from self._verified(item, points, low - width, low + 3 * width)

    def _verified(self, item: int, points: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, int, int]]:
        passage, most = self.points[item], int(self.edits[item])
        start = max(low, 0)
        region = points[start:high + len(passage)]
        if len(region) < len(passage) - most:
            return  # too little text is left for it
        same = region.tobytes().find(passage.tobytes())
        if same >= 0 and same % 4 == 0:  # an occurrence without edits needs no alignment
            yield item, start + same // 4, start + same // 4 + len(passage), 0
            return
        edits, end = align(passage, region, most)
        if edits <= most:
            back = region[:end][::-1]
            begin = end - align(passage[::-1], back[:len(passage) + most], most)[1]
            yield item, start + begin, start + end, edits


def _found(batches: Iterator[pa.RecordBatch], items: Sequence[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
    passages = Passages(items)
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        rows = {}
        for i, text in enumerate(texts):
            for item, start, end, edits in passages.search(normalised(text.as_py())):
                best = rows.get((i, item))
                if best is None or (edits, start) < (best[2], best[0]):
                    rows[i, item] = (start, end, edits)
        where = pa.array([i for i, _ in rows], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(where), pa.array([item for _, item in rows], pa.int64()),
             *(pa.array([r[c] for r in rows.values()], pa.int64()) for c in range(3))],
            ["doc_id", "item_id", "start", "end", "edits"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for each passage of ``benchmark(item_id, text)`` in ``docs``.

    One row for each document and passage, with the place of its best occurrence in characters: at most
    8 % of the passage's characters may be changed, lost or added; A-Z and a-z count as equal, and so do
    all white-space characters. Passages under 30 characters must stand there unchanged, between word boundaries;
    those without a letter or digit are not looked for. Null texts hold nothing, repeated rows are searched alike, other columns are ignored, and either table may be empty.

    The benchmark is read in blocks of bounded size, each searched for in one pass over all documents,
    without any shuffle of the documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where("item_id is not null and text is not null") \
        .select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    schema = "doc_id long, item_id long, start long, end long, edits long"
    found = None
    for block in range(blocks):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()]
        leaks = texts.mapInArrow(partial(_found, items=part), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def document_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
