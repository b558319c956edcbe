"""Remove text that an earlier place in the corpus already has, by sorted suffixes.

A byte is removed when some string of ``window`` bytes that covers it also
starts earlier: in a document with a smaller id, or earlier in the same one.

1. Every window has an anchor: its byte n-gram with the smallest hash. Equal
   windows have equal anchors at equal offsets. Consecutive windows with one
   anchor make a segment, about one per 40 bytes; only hashes and places of the
   segments are shuffled.
2. Anchors that occur once are dropped. Of equal segments all but the first are
   removed whole, which settles copies of any number without comparing texts.
3. Different segments around one anchor may still share windows. Their texts
   are gathered in buckets of anchors and sorted column by column: each round
   inserts one symbol of every segment, from the last column to the first, and
   updates the order of the collection's suffixes (the last column of its
   Burrows-Wheeler transform) and their common prefixes. The columns lie in a file
   that is read in sequence, so memory holds a few numbers per segment. A common
   prefix of ``window`` symbols marks equal windows; all but the first go.
4. An anchor with more than ``bucket_segments`` different segments does not fit
   one task. Its windows are hashed one by one and grouped by Spark instead.

Edge cases: a null text is empty. Texts shorter than ``window`` bytes lose
nothing. Rows with equal ids are one document at equal places: what is removed
from one is removed from all. Rows without an id are neither searched nor cut.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.llm.text import BASE_INVERSE, TextBlock, mixed, powers, text_blocks
from logsignal.session import free_finished_shuffles, remove_scratch, scratch_path, ship_package

GRAM = 16
LOW_HALF = np.uint64(0xFFFFFFFF)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def segments(block: TextBlock, window: int) -> tuple[np.ndarray, ...]:
    """``(row, start, windows, lead, anchor hash, segment hash)`` of the segments of every row."""
    lengths = np.diff(block.bounds)
    last = np.maximum(lengths - window + 1, 0)
    starts = np.repeat(block.bounds[:-1] - (np.cumsum(last) - last), last) + np.arange(last.sum())
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    block.span_hash(starts[:1], starts[:1])  # builds the running sums
    sums, count = block._sums, len(block.data) - GRAM + 1
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * powers(BASE_INVERSE, count))
    ranked = (grams & ~LOW_HALF) | np.arange(count, dtype=np.uint64)
    anchors = (sliding_minimum(ranked, window - GRAM + 1)[starts] & LOW_HALF).astype(np.int64)
    firsts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    counts = np.diff(np.append(firsts, len(starts)))
    begin, anchor = starts[firsts], anchors[firsts]
    row = np.searchsorted(block.bounds, begin, "right") - 1
    return (row, begin - block.bounds[row], counts, anchor - begin, grams[anchor],
            block.span_hash(begin, begin + counts + window - 1))


def repeated_windows(texts: list[bytes], leads: np.ndarray, counts: np.ndarray, order_key: np.ndarray,
                     window: int) -> np.ndarray:
    """Which windows of segments also occur in a segment with a smaller ``order_key``.

    Segments are aligned at their anchors, where equal windows meet. Returns one
    row per segment and one column per possible offset of a window before the
    anchor (column ``c`` starts ``window - GRAM - c`` bytes before it).
    """
    n, before = len(texts), window - GRAM
    width = before + window
    repeated = np.zeros((n, before + 1), dtype=bool)
    with tempfile.TemporaryFile() as columns:
        table = np.zeros((n, width), dtype=np.uint8)
        for i, text in enumerate(texts):
            at = before - leads[i]
            table[i, at:at + len(text)] = np.frombuffer(text, dtype=np.uint8)
        columns.write(np.ascontiguousarray(table.T).tobytes())
        del table
        order = np.argsort(order_key, kind="stable")
        shared = np.full(n, width, dtype=np.int16)  # common prefix with the suffix before
        shared[:1] = 0
        for column in range(width - 1, -1, -1):
            columns.seek(column * n)
            symbols = np.frombuffer(columns.read(n), dtype=np.uint8)[order]
            by_symbol = np.argsort(symbols, kind="stable")
            gaps = np.append(shared[1:], np.int16(0))
            ends = np.cumsum(np.bincount(symbols, minlength=256))
            updated, begin = np.zeros(n, dtype=np.int16), 0
            for end in ends[ends > np.concatenate([[0], ends[:-1]])]:
                places = by_symbol[begin:end]
                updated[begin + 1:end] = np.minimum.reduceat(gaps, places)[:-1] + 1
                begin = end
            order, shared = order[by_symbol], updated
            if column <= before:
                groups = np.flatnonzero(shared < window)
                first = np.repeat(np.minimum.reduceat(order_key[order], groups), np.diff(np.append(groups, n)))
                later = order[order_key[order] != first]
                # Only windows that belong to this segment; others belong to its neighbours.
                offset = column - (before - leads[later])
                repeated[later[(offset >= 0) & (offset < counts[later])], column] = True
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first column and end column of every run of true values."""
    padded = np.zeros((flags.shape[0], flags.shape[1] + 2), dtype=np.int8)
    padded[:, 1:-1] = flags
    change = np.diff(padded, axis=1)
    row, begin = np.nonzero(change == 1)
    return row, begin, np.nonzero(change == -1)[1]


def repeated_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100,
                   bucket_segments: int = 20_000) -> DataFrame:
    """``(id, begin, end)`` of byte ranges that earlier text repeats; ranges may overlap."""
    spark = documents.sparkSession
    ship_package(spark)
    docs = documents.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    made: dict[str, str] = {}

    def stored(rows: DataFrame, name: str, last_use_of: tuple[str, ...] = ()) -> DataFrame:
        """Write an intermediate table, remove those that only it still needed, and read it back."""
        made[name] = scratch_path(spark, name)
        rows.write.parquet(made[name])
        for used in last_use_of:
            remove_scratch(spark, made.pop(used))
        free_finished_shuffles(spark)
        return spark.read.parquet(made[name])

    def find(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                row, start, counts, lead, anchor, segment = segments(block, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64)),
                     batch.column(0).take(pa.array(row + block.first_row)), pa.array(start.astype(np.int32)),
                     pa.array((counts << 8 | lead).astype(np.int32))], names=["anchor", "segment", "id", "at", "shape"])

    found = stored(docs.mapInArrow(find, "anchor long, segment long, id long, at int, shape int"), "segments")
    often = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("segment") != F.max("segment")).alias("differ"))
    # Both sides of the joins are stored tables, so Spark can split the rows of a hot anchor over tasks.
    often = stored(often.filter("n > 1").drop("n"), "repeated-anchors")
    shared = stored(found.join(often, "anchor"), "shared-segments", ("segments", "repeated-anchors"))
    first = stored(shared.groupBy("anchor", "segment").agg(
        F.min(F.struct("id", "at", "shape")).alias("first"), F.bool_or("differ").alias("differ")), "first-segments")
    end = F.col("at") + F.shiftright("shape", 8) + F.lit(window - 1)
    copies = shared.drop("differ").join(first.drop("differ"), ["anchor", "segment"]).filter(
        "id <> first.id or at <> first.at").select("id", F.col("at").alias("begin"), end.alias("end"))
    copies = stored(copies, "copied-spans", ("shared-segments",))

    different = stored(first.filter("differ").select("anchor", "first.*"), "different-segments", ("first-segments",))
    sizes = different.groupBy("anchor").agg(F.count("*").alias("members"))
    per_doc = different.join(sizes, "anchor").groupBy("id").agg(
        F.collect_list(F.struct("anchor", "at", "shape", "members")).alias("wanted"))

    def cut(batches):
        for batch in batches:
            for ident, text, wanted in zip(*(batch.column(i) for i in range(3)), strict=True):
                text, wanted = text.as_py(), wanted.values
                at, shape = (np.asarray(wanted.field(i)) for i in (1, 2))
                pieces = [text[a:a + (s >> 8) + window - 1] for a, s in zip(at.tolist(), shape.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), ident.as_py())), *(wanted.field(i) for i in range(4)), pa.array(pieces, pa.binary())],
                    names=["id", "anchor", "at", "shape", "members", "piece"])

    pieces = stored(docs.join(per_doc, "id").select("id", F.col("text").cast("binary").alias("text"), "wanted").mapInArrow(
        cut, "id long, anchor long, at int, shape int, members long, piece binary"), "segment-texts", ("different-segments",))

    few = pieces.filter(F.col("members") <= bucket_segments)
    buckets = few.count() // bucket_segments + 1

    def sort_bucket(table: pa.Table) -> pa.Table:
        ident, at, shape = (np.asarray(table.column(c)) for c in ("id", "at", "shape"))
        lead, counts = shape & 255, shape >> 8
        place = np.lexsort((at + lead, ident))
        order_key = np.empty(len(place), dtype=np.int64)
        same = np.concatenate([[False], (np.diff(ident[place]) == 0) & (np.diff((at + lead)[place]) == 0)])
        order_key[place] = np.cumsum(~same)
        flags = repeated_windows(table.column("piece").to_pylist(), lead, counts, order_key, window)
        row, begin, stop = _runs(flags)
        begin = at[row] + lead[row] - (window - GRAM) + begin
        stop = at[row] + lead[row] - (window - GRAM) + stop - 1 + window
        return pa.table({"id": ident[row], "begin": begin.astype(np.int32), "end": stop.astype(np.int32)})

    sorted_out = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket")).applyInArrow(
        sort_bucket, "id long, begin int, end int")

    def each_window(batches):
        for batch in batches:
            for block in text_blocks(batch.column("piece").cast(pa.large_binary()).view(pa.large_string())):
                rows = np.arange(block.rows) + block.first_row
                counts = np.asarray(batch.column("shape"))[rows] >> 8
                steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                begin = np.repeat(block.bounds[:-1], counts) + steps
                rows = np.repeat(rows, counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.span_hash(begin, begin + window).view(np.int64)), batch.column("anchor").take(pa.array(rows)),
                     batch.column("id").take(pa.array(rows)),
                     pa.array((np.asarray(batch.column("at"))[rows] + steps).astype(np.int32))],
                    names=["hash", "anchor", "id", "begin"])

    many = pieces.filter(F.col("members") > bucket_segments).select("anchor", "id", "at", "shape", "piece")
    windows = many.mapInArrow(each_window, "hash long, anchor long, id long, begin int")
    earliest = windows.groupBy("hash", "anchor").agg(F.min(F.struct("id", "begin")).alias("first"), F.count("*").alias("n"))
    hashed_out = windows.join(earliest.filter("n > 1"), ["hash", "anchor"]).filter(
        "id <> first.id or begin <> first.begin").select("id", "begin", (F.col("begin") + F.lit(window)).alias("end"))
    return stored(copies.unionByName(sorted_out).unionByName(hashed_out), "repeated-spans", ("copied-spans", "segment-texts"))


def remove_repeated_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100,
                          **settings) -> DataFrame:
    """``(<id_col>, n_bytes, spans, kept)`` of every row.

    ``spans`` lists the removed byte ranges, merged and in order; ``kept`` holds the
    remaining bytes, which may start or end inside a character.
    """
    spans = repeated_spans(documents, id_col, text_col, window, **settings)
    per_doc = spans.groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("found"))
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def remove(batches):
        for batch in batches:
            sizes, merged, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                text, joined, rest, done = text.as_py() or b"", [], [], 0
                for span in sorted((s["begin"], s["end"]) for s in found.as_py() or ()):
                    if joined and span[0] <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], span[1])
                    else:
                        joined.append(list(span))
                for begin, end in joined:
                    rest.append(text[done:begin])
                    done = end
                rest.append(text[done:])
                sizes.append(len(text))
                merged.append([{"begin": b, "end": e} for b, e in joined])
                kept.append(b"".join(rest))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(merged, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "spans", "kept"])

    return rows.join(per_doc, "id", "left").mapInArrow(
        remove, "id long, n_bytes long, spans array<struct<begin: int, end: int>>, kept binary").withColumnRenamed("id", id_col)
