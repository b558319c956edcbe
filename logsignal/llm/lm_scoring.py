"""Language-model scores of documents, computed with joins.

The model is a word-pair model with stupid backoff, counted on all other documents:
a document's own words are taken off the counts before it is scored, so text that
nothing else resembles scores low. With the counts that are left, a word scores
``count(pair) / count(predecessor)`` if the pair is known, else ``0.4 * count(word) /
words``, and unknown words score ``0.4 * 0.4 / words``, with the words of the whole corpus.
A document's score is the sum of the logarithms.

The sum is split so that every n-gram adds its own term: each word starts as unknown,
a known word adds what it scores above that, and a known pair adds what it scores
above its backed-off word. A pair's row in the count table holds the counts of both
of its words as well, so a term needs one row of the table and the document's own
counts. Scoring is then one join of the documents' exploded n-grams with the table,
both partitioned by the hashed n-gram, and one sum per document. The table's rows have
different keys and are spread evenly, so each partition of it fits a hash table. N-grams that occur
once in the corpus are unknown to every document, so the table leaves them out.

The most frequent n-grams (``broadcast_grams`` at most) are looked up in the tasks
that read the texts: they are most of the rows and all of the hot keys. The same
tasks hold a bitmap of fixed size with the places of the other n-grams of the table,
and leave out of the join those that surely are not there.

Words are compared as written; words and pairs have 64-bit keys, hashes of 63 bits
with the sign left free. Edge cases: a text without words, or a null text, has no
words, score 0 and a null mean. Copies of a document know each other. Rows with equal
ids are added up as one document; rows without an id count in the table but get no score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.llm.text import TextBlock, mixed, text_blocks
from logsignal.session import free_finished_shuffles, remove_scratch, scratch_path, ship_package

BACKOFF = 0.4
SLICES = 2  # n-grams are counted in this many passes, which bounds the disk for their shuffle
PLACE_BITS = 27  # the bitmap of n-grams in the table has 2^27 bits, 16 MB


def word_keys(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word, and the word count before each row."""
    starts, ends, before = block.words()
    return np.maximum((block.span_hash(starts, ends) >> np.uint64(1)).astype(np.int64), 1), before


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    joined = mixed(a.astype(np.uint64) * np.uint64(3) + b.astype(np.uint64))
    return np.maximum((joined >> np.uint64(1)).astype(np.int64), 1)


def has_predecessor(before: np.ndarray, n: int) -> np.ndarray:
    """Whether each word has a word before it in its row."""
    inner = np.ones(n, dtype=bool)
    inner[before[:-1][before[:-1] < before[1:]]] = False
    return inner


def _different(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key stands (one place of each), and how often it occurs."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return order[first], np.diff(np.append(first, len(keys)))


def count_grams(documents: DataFrame, text_col: str, path: str) -> None:
    """Write ``(a, b, n)`` for all words (b = 0) and word pairs that occur more than once; a = 0 counts all words."""
    for part in range(SLICES):
        def count(batches, part=part):
            for batch in batches:
                found, n_words = [], 0
                for block in text_blocks(batch.column(0)):
                    words, before = word_keys(block)
                    second = np.flatnonzero(has_predecessor(before, len(words)))
                    pairs = pair_keys(words[second - 1], words[second])
                    mine = words[words % SLICES == part]
                    at, n = _different(mine)
                    found.append((mine[at], np.zeros_like(n), n))
                    chosen = np.flatnonzero(pairs % SLICES == part)
                    at, n = _different(pairs[chosen])
                    at = second[chosen[at]]
                    found.append((words[at - 1], words[at], n))
                    n_words += len(words)
                if n_words:
                    a, b, n = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(np.append(x, y)) for x, y in ((a, 0), (b, 0), (n, n_words))], names=["a", "b", "n"])

        counts = documents.select(text_col).mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
        counts.filter("n > 1 or a = 0").write.mode("append").parquet(path)
        free_finished_shuffles(documents.sparkSession)


def gram_table(counts: DataFrame) -> DataFrame:
    """``(gram, n, n_a, n_b)``: the count of every n-gram, and for pairs those of their words (else 0)."""
    words = counts.filter("b = 0 and a <> 0").select(F.col("a").alias("gram"), "n")
    # Hash joins spare the sorting of all pairs; a partition of the words is small.
    pairs = counts.filter("b <> 0").join(words.select(F.col("gram").alias("a"), F.col("n").alias("n_a")).hint("shuffle_hash"), "a").join(
        words.select(F.col("gram").alias("b"), F.col("n").alias("n_b")).hint("shuffle_hash"), "b")

    def with_keys(batches):
        for batch in batches:
            a, b = (batch.column(i).to_numpy() for i in range(2))
            yield pa.RecordBatch.from_arrays([pa.array(pair_keys(a, b)), *batch.columns[2:]], names=["gram", "n", "n_a", "n_b"])

    zero = F.lit(0).cast("long")
    return pairs.select("a", "b", "n", "n_a", "n_b").mapInArrow(with_keys, "gram long, n long, n_a long, n_b long").unionByName(
        words.withColumns({"n_a": zero, "n_b": zero}))


def frequent_grams(table: DataFrame, limit: int) -> tuple[int, list[np.ndarray]]:
    """The at most ``limit`` most frequent rows as arrays in the order of their keys, and the count from which they are taken."""
    level = F.floor(8 * F.log2("n")).cast("int")
    sizes, least, taken = {r[0]: r[1] for r in table.groupBy(level).count().collect()}, 1 << 62, 0
    for k in sorted(sizes, reverse=True):
        taken += sizes[k]
        if taken > limit:
            break
        least = int(np.ceil(2 ** (k / 8) - 1e-9))
    found = table.filter(F.col("n") >= least).toArrow().combine_chunks()
    columns = [found.column(c).to_numpy() for c in ("gram", "n", "n_a", "n_b")]
    order = np.argsort(columns[0])
    return least, [c[order] for c in columns]


def places_of(grams: DataFrame) -> np.ndarray:
    """A bitmap of the hashed places of the keys in ``grams``, as 64-bit words."""
    place = F.col("gram").bitwiseXOR(F.shiftright("gram", 36)).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    found = grams.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    table, bitmap = found.toArrow(), np.zeros(1 << PLACE_BITS - 6, dtype=np.int64)
    bitmap[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return bitmap


def may_be_known(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    place = (grams ^ (grams >> 36)) & ((1 << PLACE_BITS) - 1)
    return (bitmap[place >> 6] >> (place & 63)) & 1 == 1


def own_grams(words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every different n-gram of every row: ``(row, gram, own, own_a, own_b)`` with the row's own counts."""
    rows = np.repeat(np.arange(len(before) - 1), np.diff(before))

    def different(row: np.ndarray, gram: np.ndarray):
        both = mixed(gram.astype(np.uint64) + (row.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(both)
        both = both[order]
        first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])[:len(row)])
        return order, first, np.diff(np.append(first, len(row)))

    order, first, n = different(rows, words)
    own = np.empty(len(words), dtype=np.int64)
    own[order] = np.repeat(n, n)
    second = np.flatnonzero(has_predecessor(before, len(words)))
    pairs = pair_keys(words[second - 1], words[second])
    pair_order, pair_first, pair_n = different(rows[second], pairs)
    at, word_at = pair_order[pair_first], order[first]
    none = np.zeros(len(n), dtype=np.int64)
    return (np.concatenate([rows[word_at], rows[second][at]]), np.concatenate([words[word_at], pairs[at]]), np.concatenate([n, pair_n]),
            np.concatenate([none, own[second - 1][at]]), np.concatenate([none, own[second][at]]))


def score_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    broadcast_grams: int = 500_000) -> DataFrame:
    """``(<id_col>, n_words, log_score, mean_log_score)`` of every document."""
    spark = documents.sparkSession
    ship_package(spark)
    counts_path, path = scratch_path(spark, "gram-counts"), scratch_path(spark, "gram-table")
    count_grams(documents, text_col, counts_path)
    counts = spark.read.parquet(counts_path)
    corpus_words = counts.filter("a = 0").agg(F.max("n")).first()[0] or 0
    gram_table(counts).write.parquet(path)
    remove_scratch(spark, counts_path)
    free_finished_shuffles(spark)
    table = spark.read.parquet(path)
    least, (known, *known_counts) = frequent_grams(table, broadcast_grams)
    rare = table.filter(F.col("n") < least)
    bitmap = places_of(rare)
    free_finished_shuffles(spark)
    one_word = float(np.log(BACKOFF / max(corpus_words, 1)))  # a backed-off word that occurs once
    unknown = one_word + float(np.log(BACKOFF))

    def explode(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words, before = word_keys(block)
                n_words = np.diff(before)
                score = n_words * unknown
                row, gram, *own = own_grams(words, before)
                place = np.minimum(np.searchsorted(known, gram), max(len(known) - 1, 0))
                hit = known[place] == gram if len(known) else np.zeros(len(gram), dtype=bool)
                if hit.any():
                    n, n_a, n_b = (c[place[hit]] - o[hit] for c, o in zip(known_counts, own, strict=True))
                    with np.errstate(divide="ignore", invalid="ignore"):
                        above = np.log(n) - np.where(known_counts[1][place[hit]] == 0, np.log(BACKOFF), np.log(n_a) + np.log(n_b) + one_word)
                    score = score + np.bincount(row[hit], np.where(n > 0, own[0][hit] * above, 0.0), block.rows)
                left = np.flatnonzero(~hit)
                left = left[may_be_known(bitmap, gram[left])]
                left = left[np.argsort(row[left].astype(np.int32), kind="stable")]  # equal ids side by side take less room
                ids, rows = batch.column(0), block.rows
                names = ["id", "gram", "own", "own_ab", "score"]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row[left] + block.first_row)), pa.array(gram[left]), pa.array(own[0][left]),
                     pa.array(own[1][left] << 32 | own[2][left]), pa.nulls(len(left), pa.float64())], names=names)
                # One row per text with its words and what is known already; its key is negative and matches no n-gram.
                yield pa.RecordBatch.from_arrays([ids[block.first_row:block.first_row + rows], pa.array(-1 - np.arange(rows)),
                                                  pa.array(n_words), pa.nulls(rows, pa.int64()), pa.array(score)], names=names)

    rows = documents.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), text_col)
    grams = rows.mapInArrow(explode, "id long, gram long, own long, own_ab long, score double")
    n, n_a = F.col("n") - F.col("own"), F.col("n_a") - F.shiftright("own_ab", 32)
    n_b = F.col("n_b") - F.col("own_ab").bitwiseAND(F.lit((1 << 32) - 1))
    above = F.ln(n) - F.when(F.col("n_a") == 0, float(np.log(BACKOFF))).otherwise(F.ln(n_a) + F.ln(n_b) + one_word)
    text = F.col("gram") < 0
    term = F.when(text, F.col("score")).when(n > 0, F.col("own") * above).otherwise(0.0)
    scored = grams.join(rare.hint("shuffle_hash"), "gram", "left").groupBy("id").agg(F.sum(F.when(text, F.col("own"))).alias("n_words"), F.sum(term).alias("log_score"))
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score",
                         F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
