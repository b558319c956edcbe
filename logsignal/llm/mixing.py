"""Mix sources to target weights by Poisson replication.

Each source gets the mean repetition rate that brings it to its target share of
``target_rows`` rows. A document's count is drawn by inverting the Poisson
distribution of that rate at a uniform number hashed from the seed and its id,
so a rerun or a lost task draws the same counts. The document is then repeated
that many times (zero drops it) and all rows are shuffled globally.

Edge cases: rows without a source form a source of their own. Rows with equal
ids draw equal counts. Rows without an id are stored once, and each draws by its
own row number. A source missing from ``weights`` has weight zero. Without rows the
result is empty. An input column named ``copy`` is replaced.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.session import scratch_path, ship_package

BROADCAST_SOURCES = 50_000


def poisson_steps(rate: float) -> np.ndarray:
    """The cumulative Poisson probabilities of 0, 1, 2, ..., far into the tail."""
    ks = np.arange(1, int(np.ceil(rate + 10 * np.sqrt(rate) + 20)) + 1)
    return np.cumsum(np.exp(np.concatenate([[-rate], -rate + np.cumsum(np.log(rate / ks))])))


def source_rates(documents: DataFrame, source_col: str = "source", weights: dict[str, float] | None = None,
                 exponent: float = 0.5, target_rows: int | None = None) -> DataFrame:
    """``(source, rows, rate)``: each source's size and mean repetition rate.

    Without ``weights``, a source's weight is its row count to the power
    ``exponent``, which lifts small sources and holds down large ones.
    """
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("rows"))
    if weights is None:
        weight = F.pow(F.col("rows").cast("double"), F.lit(exponent))
    else:
        weight = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]),
                                         F.col("source")), F.lit(0.0)).cast("double") if weights else F.lit(0.0)
    sizes = sizes.withColumn("weight", weight)
    all_weights, all_rows = sizes.agg(F.sum("weight"), F.sum("rows")).first()
    wanted = (all_rows or 0) if target_rows is None else target_rows
    return sizes.select("source", "rows", (F.col("weight") * F.lit(float(wanted / (all_weights or 1))) / F.col("rows")).alias("rate"))


def mix_sources(documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", seed: int = 7,
                **targets) -> DataFrame:
    """The repeated documents in random order, with ``copy`` counting each document's repetitions from 1."""
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.drop("copy")

    @F.pandas_udf("array<double>")
    def steps(rates: pd.Series) -> pd.Series:
        return rates.map(poisson_steps)

    rates = source_rates(documents, source_col, **targets).filter("rate > 0").select("source", steps("rate").alias("steps"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # Rows travel in a struct, so no column of theirs can clash.
    rows = documents.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), F.col(id_col).isNull().alias("unnamed"),
                            F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
    path = scratch_path(spark, "rows-without-id")
    rows.filter("unnamed").withColumn("draw", F.xxhash64(F.lit(seed), F.lit("row"), F.monotonically_increasing_id())).write.parquet(path)
    rows = rows.filter("not unnamed").unionByName(spark.read.schema(rows.schema).parquet(path))
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    drawn = rows.join(rates, rows["source"].eqNullSafe(rates["source"])).select("row", "draw", "steps", uniform.alias("uniform"))
    count = F.size(F.filter("steps", lambda below: below <= F.col("uniform")))
    copies = drawn.select("row", "draw", count.alias("n")).filter("n > 0").select(
        "row", "draw", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col("draw"), F.col("copy"))
    return copies.repartition(order).sortWithinPartitions(order).select("row.*", "copy")
