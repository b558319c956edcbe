"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint is the bitwise majority of the XXH64 hashes of its word
shingles. Two fingerprints are linked when they differ in at most ``max_bits``
bits, and linked documents form groups.

Equal fingerprints collapse to one row first, so copies never meet each other.
The 64 bits are cut into ``max_bits + 2`` blocks; a close pair agrees on at
least two of them, so fingerprints are joined on every pair of blocks and the
bit distance is checked. A block value that more than ``pair_limit``
fingerprints share is not joined pair by pair. There, each fingerprint lists
itself and its one-bit neighbours: two fingerprints share an entry exactly when
they are at most two bits apart, and each entry links its members to the
smallest one. Work stays proportional to the members, and no link is lost.

Edge cases: a null text is an empty text; a text without words has fingerprint
zero and links like any other. Rows with equal ids are one document and share a
group. A row without an id never links and has a null ``component_id``.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logsignal.llm.text import LOWER_BYTES
from logsignal.operators.graph import connected_components
from logsignal.session import cut_lineage, ship_package

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text, as a signed integer."""
    words = text.translate(LOWER_BYTES).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)), repeat(HASH_SEED))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        part = np.fromiter(hashes, dtype=">u8", count=min(HASHES_AT_ONCE, count - start))
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(id, fp)`` of every row, with the fingerprint as a long."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def compute(batches):
        for batch in batches:
            fps = [text_fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=["id", "fp"])

    return rows.mapInArrow(compute, "id long, fp long")


def close_pairs(prints: DataFrame, max_bits: int = 2, pair_limit: int = 64) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp`` that connect all those within ``max_bits`` bits."""
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(len(edges) - 1)]
    shared = [a | b for a, b in combinations(masks, 2)]

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    keys = F.array(*[F.struct(F.lit(n).alias("n"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("bits"))
                     for n, m in enumerate(shared)])
    blocks = prints.select("fp", F.inline(keys))
    sizes = blocks.groupBy("n", "bits").agg(F.count("*").alias("members")).filter("members > 1")
    blocks = cut_lineage(blocks.join(sizes, ["n", "bits"]))

    few = blocks.filter(F.col("members") <= pair_limit)
    pairs = few.alias("x").join(few.alias("y"), ["n", "bits"]).filter("x.fp < y.fp").filter(
        F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits).select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))

    # Entries of a crowded block: for two bits the fingerprint and its one-bit
    # neighbours, for one bit the fingerprint with one bit left open.
    def entries(mask: int):
        free = [1 << b for b in range(64) if not mask >> b & 1]
        if max_bits == 2:
            return F.array(*[F.struct(F.lit(0).alias("open"), F.col("fp").bitwiseXOR(F.lit(signed(b))).alias("near"))
                             for b in (0, *free)])
        return F.array(*[F.struct(F.lit(b.bit_length()).alias("open"),
                                  F.col("fp").bitwiseAND(F.lit(signed(~b & (1 << 64) - 1))).alias("near")) for b in free])

    many = blocks.filter(F.col("members") > pair_limit)
    listed = None
    for n, mask in enumerate(shared):
        part = many.filter(F.col("n") == n).select("n", "fp", F.inline(entries(mask)))
        listed = part if listed is None else listed.unionByName(part)
    hubs = listed.groupBy("n", "open", "near").agg(F.min("fp").alias("a"), F.count("*").alias("m")).filter("m > 1")
    stars = listed.join(hubs, ["n", "open", "near"]).filter("a <> fp").select("a", F.col("fp").alias("b"))
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2, pair_limit: int = 64) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` of every row.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id that can be reached over links, the row's own included.
    """
    rows = cut_lineage(fingerprints(documents, id_col, text_col, shingle_words))
    known = rows.filter("id is not null")
    prints = cut_lineage(known.groupBy("fp").agg(F.min("id").alias("first")))
    links = close_pairs(prints.select("fp"), max_bits, pair_limit)
    # The nodes of the graph are documents: the first one of each fingerprint,
    # and the other fingerprints' first ones where one id holds several texts.
    first = prints.select(F.col("fp").alias("b"), F.col("first").alias("dst"))
    between = links.join(prints.select(F.col("fp").alias("a"), F.col("first").alias("src")), "a").join(first, "b")
    several = known.groupBy("id").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).filter("lo <> hi")
    same_id = known.join(several.select("id"), "id").join(prints, "fp").select(
        F.col("id").alias("src"), F.col("first").alias("dst"))
    edges = cut_lineage(between.select("src", "dst").unionByName(same_id))
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    groups = connected_components(nodes, edges)
    labels = prints.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "fp", F.coalesce("comp", "first").alias("component_id"))
    return rows.join(labels, "fp", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each_group(documents: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``documents`` whose id is the smallest of its group, and rows without an id."""
    groups = near_duplicate_groups(documents, id_col, **settings)
    dropped = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return documents.join(dropped, id_col, "left_anti").select(documents.columns)
