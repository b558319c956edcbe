"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over ``SPAN`` consecutive words that ignores some
positions, so a changed word there does not hide the match. Documents and
benchmark items are hashed under every mask; equal hashes are hits. At each hit
the two texts are laid side by side, and the longest stretch is measured that
starts and ends on equal words and where at least 80% of the words agree. It
counts as contamination when it has ``min_words`` words, or as many as the item.
So does a whole item of which 80% agree, with changed words at its ends.

The masks together hit every run of 8 or more words of which 80% agree, wherever
the changed words stand. (All cases of up to 25 words were counted out; of two
halves of a longer run, one agrees as well.)

Benchmark items are taken in slices of at most ``slice_words`` words; the word
hashes of one slice go to every task, and each slice is matched against every
whole document.

Words are compared with A to Z lower-cased. Edge cases: null and empty texts
have no words and never match; items shorter than ``SPAN`` words are too short
to tell from chance and are ignored; rows without an id are matched and listed
with a null id; repeated rows and repeated items are each listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.llm.text import TextBlock, mixed, text_blocks
from logsignal.session import ship_package

MASKS = ("10011111", "11101011", "11111100", "11011101", "11011011", "01011111", "11100111", "01111011")
SPAN = len(MASKS[0])
EQUAL_PER_CHANGED = 4  # 80% of the words agree


def mask_hashes(words: np.ndarray) -> list[np.ndarray]:
    """For each mask, the hash of the selected words at every start position."""
    n = max(len(words) - SPAN + 1, 0)
    found = []
    for number, mask in enumerate(MASKS):
        total = np.full(n, number + 1, dtype=np.uint64)
        for i in (i for i, kept in enumerate(mask) if kept == "1"):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
        found.append(mixed(total))
    return found


class BenchmarkIndex:
    """The words of some benchmark items and where each masked hash occurs in them."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.ids = [i for i, _ in items]
        words, lengths = [], [0]
        for block in text_blocks(pa.array([t for _, t in items], pa.string())):
            block = block.lowered()
            starts, ends, before = block.words()
            words.append(block.span_hash(starts, ends))
            lengths.extend(np.diff(before))
        self.words = np.concatenate(words) if words else np.zeros(0, dtype=np.uint64)
        self.bounds = np.cumsum(lengths)
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        hashes, places = [], []
        for h in mask_hashes(self.words):
            inside = np.flatnonzero(np.arange(len(h)) + SPAN <= last[:len(h)])
            hashes.append(h[inside])
            places.append(inside)
        hashes, places = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order]
        bits = max(int(len(hashes)).bit_length() + 5, 16)
        self.shift = np.uint64(64 - bits)
        self.filter = np.zeros(1 << bits, dtype=bool)
        self.filter[self.hashes >> self.shift] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word position in ``words`` and one in the items that share a masked hash."""
        here, there = [], []
        for h in mask_hashes(words):
            at = np.flatnonzero(self.filter[h >> self.shift])
            low = np.searchsorted(self.hashes, h[at], "left")
            count = np.searchsorted(self.hashes, h[at], "right") - low
            here.append(np.repeat(at, count))
            steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            there.append(self.places[np.repeat(low, count) + steps])
        return np.concatenate(here), np.concatenate(there)


def longest_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Begin and end of the longest stretch that starts and ends on equal words and agrees in at least 80%."""
    begins = np.flatnonzero(equal)
    if not len(begins):
        return 0, 0
    # A stretch agrees well enough when its scores sum to 0 or more.
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -EQUAL_PER_CHANGED))])
    lowest = np.minimum.accumulate(score[begins])
    first = begins[np.searchsorted(-lowest, -score[begins + 1])]
    best = int(np.argmax(begins + 1 - first))
    return int(first[best]), int(begins[best]) + 1


def overlaps_in(block: TextBlock, index: BenchmarkIndex, min_words: int) -> list[tuple[int, int, int, int, int]]:
    """``(row, item, first word, words, equal words)`` of every overlap in a block of lower-cased texts."""
    starts, ends, before = block.words()
    words = block.span_hash(starts, ends)
    here, there = index.hits(words)
    row = np.searchsorted(before, here, "right") - 1
    item = np.searchsorted(index.bounds, there, "right") - 1
    # All hits on one diagonal of one text and one item are checked once.
    found = []
    for r, i, shift in np.unique(np.stack([row, item, here - there], axis=1), axis=0).tolist():
        low = max(index.bounds[i], before[r] - shift)
        high = min(index.bounds[i + 1], before[r + 1] - shift)
        equal = index.words[low:high] == words[low + shift:high + shift]
        begin, end = longest_stretch(equal)
        item_words = index.bounds[i + 1] - index.bounds[i]
        wanted = min(min_words, item_words)
        n_equal = int(equal.sum())
        if end - begin < wanted and len(equal) == item_words and n_equal >= EQUAL_PER_CHANGED * (item_words - n_equal):
            begin, end = 0, len(equal)
        if end - begin >= wanted:
            found.append((r, i, int(low + shift - before[r]) + begin, end - begin, int(equal[begin:end].sum())))
    return found


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", min_words: int = 13,
                       slice_words: int = 2_000_000) -> DataFrame:
    """``(<id_col>, item_id, first_word, n_words, n_equal)`` of every overlap of a document with an item."""
    ship_package(documents.sparkSession)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = total // (2 * slice_words) + 1  # a word and its space have two characters at least
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    result = None
    for part in range(slices):
        index = BenchmarkIndex([tuple(r) for r in items.filter(
            F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == part).collect()])

        def match(batches, index=index):
            for batch in batches:
                ids, found = batch.column(0), []
                for block in text_blocks(batch.column(1)):
                    found += [(block.first_row + r, *rest) for r, *rest in overlaps_in(block.lowered(), index, min_words)]
                if found:
                    row, item, *numbers = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(row)), pa.array([index.ids[i] for i in item], pa.int64()),
                         *[pa.array(n, pa.int64()) for n in numbers]],
                        names=["id", "item_id", "first_word", "n_words", "n_equal"])

        matched = rows.mapInArrow(match, "id long, item_id long, first_word long, n_words long, n_equal long")
        result = matched if result is None else result.unionByName(matched)
    return result.withColumnRenamed("id", id_col)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``documents`` without any overlap with an item; rows without an id stay."""
    hit = benchmark_overlaps(documents, benchmark, id_col, **settings).select(id_col).filter(F.col(id_col).isNotNull())
    return documents.join(hit.distinct(), id_col, "left_anti").select(documents.columns)
