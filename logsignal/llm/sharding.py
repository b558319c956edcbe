"""Uniform shuffle into shards of exact sizes.

The rows are stored once with a unique number each; parts are runs of stored rows.
The row counts of the stored partitions reach the Spark driver, which draws how many
rows each part sends to each shard from the multivariate hypergeometric distribution:
the law that a full random permutation would follow. Each part deals its rows out by
those counts in random order, and each shard permutes what it receives, so shard sizes
are exact by construction.

A shard is permuted in pieces, which hashes of the row numbers pick. One pass over the
row numbers alone counts the pieces, so every piece knows its first slot and is sorted on
its own. There are as many pieces as the stored bytes ask for, however long single rows are.

Order comes from seeded draws and hashes of the row numbers. So equal rows are
shuffled like all others, and a task that runs again deals its rows as before. Only the
drawn counts pass through the Spark driver, about ``MAX_DRAWS`` at most.

Edge cases: nulls and empty texts are values like any other; equal rows get
different slots. With fewer rows than shards, some shards are empty. Input
columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.session import scratch_path, ship_package

MAX_DRAWS = 4_000_000  # parts times shards
ROWS_PER_PART = 1_000_000
PIECE_BYTES = 64 << 20  # as stored
PLACE_BITS = 33  # a row number holds the stored partition, and the row's place in it in the lower bits


def deal_counts(part_rows: list[int], shard_rows: np.ndarray, seed: int) -> np.ndarray:
    """How many rows each part sends to each shard; rows sum to parts, columns to shards."""
    rng = np.random.default_rng(seed)
    left = shard_rows.astype(np.int64).copy()
    counts = np.zeros((len(part_rows), len(left)), dtype=np.int64)
    for i, rows in enumerate(part_rows):
        # A chain of one-shard draws: exact, and not limited to 10^9 rows in all.
        rest, wanted = int(left.sum()), int(rows)
        for j in np.flatnonzero(left):
            if not wanted:
                break
            rest -= int(left[j])
            counts[i, j] = _hypergeometric(rng, int(left[j]), rest, wanted)
            wanted -= int(counts[i, j])
        left -= counts[i]
    return counts


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """One hypergeometric draw; sizes beyond numpy's limit are drawn in slices."""
    if bad == 0:
        return drawn
    limit = 10**9 - 1
    if good <= limit and bad <= limit:
        return int(rng.hypergeometric(good, bad, drawn))
    half_good, half_bad = good // 2, bad // 2
    from_half = _hypergeometric(rng, half_good + half_bad, good + bad - half_good - half_bad, drawn)
    return (_hypergeometric(rng, half_good, half_bad, from_half)
            + _hypergeometric(rng, good - half_good, bad - half_bad, drawn - from_half))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0 upward without gaps in each shard) to every row.

    Shard sizes differ by at most one row.
    """
    spark = rows.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "numbered-rows")
    most_parts = max(MAX_DRAWS // shards, 1000)
    # Rows travel in a struct, so no column of theirs can clash.
    rows.drop("shard", "slot").coalesce(most_parts // 2).select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("_row")).write.parquet(path)
    rows = spark.read.parquet(path)
    files = rows.groupBy(F.shiftright("_row", PLACE_BITS).alias("partition"), "_metadata.file_path").agg(
        F.count("*").alias("n"), F.max("_metadata.file_size").alias("bytes"))
    found = {r.partition: (r.n, r.bytes) for r in files.groupBy("partition").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes")).collect()}
    total = sum(n for n, _ in found.values())
    part_size = max(ROWS_PER_PART, -(-2 * total // most_parts))
    part_rows, first_part = [], np.zeros(max(found, default=0) + 1, dtype=np.int64)
    for partition, (n, _) in sorted(found.items()):
        first_part[partition] = len(part_rows)
        part_rows += [min(part_size, n - start) for start in range(0, n, part_size)]
    counts = deal_counts(part_rows, np.array([total // shards + (s < total % shards) for s in range(shards)]), seed)

    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        last, dealt_out = -1, None
        for numbers in batches:
            number = numbers.to_numpy()
            place = number & ((1 << PLACE_BITS) - 1)
            part = first_part[number >> PLACE_BITS] + place // part_size
            dealt = np.zeros(len(number), dtype=np.int32)
            for p in np.unique(part):
                if p != last:
                    last, dealt_out = p, np.repeat(np.arange(shards, dtype=np.int32), counts[p])
                    np.random.default_rng([seed, p]).shuffle(dealt_out)
                dealt[part == p] = dealt_out[place[part == p] % part_size]
            yield pd.Series(dealt)

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(size for _, size in found.values()) // PIECE_BYTES)
    order = F.xxhash64(F.lit(seed + 2), "_row")
    dealt = rows.withColumns({"shard": F.pandas_udf(deal, "int")("_row"), "_piece": F.pmod(order, F.lit(-(-tasks // shards)))})
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_piece")) - F.col("_n")
    starts = dealt.groupBy("shard", "_piece").agg(F.count("*").alias("_n")).select("shard", "_piece", before.alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy(order, "_row"))
    return dealt.withColumn("_place", place).join(starts, ["shard", "_piece"]).select(
        "row.*", (F.col("_start") + F.col("_place") - 1).alias("slot"), "shard")
