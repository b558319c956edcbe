"""URL filter, mixing and sharding on small rows made up for the tests, and on the stored pages."""

from __future__ import annotations

import math
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsignal.llm import mixing, sharding, url_filter
from tests.conftest import sf_dir


def by_hand(url):
    """Host, path and rule of a URL, in plain Python."""
    _, found, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r, _ in url_filter.RULES if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


ODD_URLS = [None, "", "no scheme", "http://", "HTTP://A.EXAMPLE.NET/en/x?y://z/", "x://net", "x://net/", "ftp://notnet/", "http://É.Org/fr/#a/b",
            "http://example.com/de/1?a=1&b=2", "http://a.example.com/de", "a://b://example.net/en/", "http://org/fr/\nx", "http://x.y?q/net/"]


def test_stored_and_odd_urls(spark):
    pages = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "pages.parquet")).select("page_id", "url")
    odd = spark.createDataFrame(list(enumerate(ODD_URLS, 10**6)), "page_id long, url string")
    rows = url_filter.judge_urls(pages.unionByName(odd).withColumn("verdict", F.lit("clash"))).collect()
    assert len(rows) == pages.count() + len(ODD_URLS)
    says = dict(url_filter.RULES)
    for r in rows:
        assert (r.host, r.path, r.rule) == by_hand(r.url)
        assert r.verdict == says[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_trees_follow_their_labels(spark):
    """URLs that no rule decides are judged like the labelled ones they resemble."""
    urls = [f"http://shop{i}.biz/{'x' * 40}/{i}{i}{i}?a=1&b=2&c={i}" for i in range(200)]
    urls += [f"https://news{i}.info/story/{'abcdefgh'[i % 8]}" for i in range(200)]
    rules = [(u.split("//")[1].split("/")[0] + "/", "block" if "biz" in u else "allow") for u in urls[::2]]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    table = url_filter.judge_urls(pages, rules=tuple(rules[:30] + rules[-30:]))
    wrong = [r.url for r in table.filter("rule is null").collect() if r.verdict != ("block" if "biz" in r.url else "allow")]
    assert not wrong


def test_all_labelled_rows_count_for_directories(spark):
    """Directories outside the small sample, and URLs with many copies."""
    def urls(hosts):  # hosts of the same letters, so that only the directory tells
        return [f"http://{hosts[i % 2]}.com/d{i}/p" for i in range(100, 400)]

    pages = spark.createDataFrame([(u,) for u in urls(["abc", "acb"]) * 50 + urls(["bca", "bca"])], "url string")
    judged = url_filter.judge_urls(pages, rules=(("abc.com/", "block"), ("acb.com/", "allow")), sample_rows=60)
    found = {r.path: r.verdict for r in judged.filter("rule is null").collect()}
    assert found == {f"/d{i}/p": "allow" if i % 2 else "block" for i in range(100, 400)}


def test_one_blocked_page_does_not_block_its_suffix(spark):
    urls = ["http://bad.com/a/1"] + [f"http://site{i}.com/a/{i}" for i in range(40)]
    urls += [f"http://h{i}.{'net' if i % 2 else 'org'}/a/{i}" for i in range(400)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    judged = url_filter.judge_urls(pages, rules=(("bad.com/", "block"), ("net/", "block"), ("org/", "allow")))
    found = [r.verdict for r in judged.filter("rule is null").collect()]
    assert found == ["allow"] * 40


def test_urls_without_examples_are_allowed(spark):
    pages = spark.createDataFrame([("http://a.b/",), (None,)], "url string")
    assert {r.verdict for r in url_filter.judge_urls(pages).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_mixing_reaches_the_weights(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").when(
        F.col("id") % 10 < 9, "small").alias("source"), F.lit(9).alias("copy"))
    sizes = {"big": 14_000, "small": 4_000, None: 2_000}
    mixed = mixing.mix_sources(rows).groupBy("source").count().collect()
    total = sum(n**0.5 for n in sizes.values())
    for source, count in mixed:
        assert count == pytest.approx(20_000 * sizes[source] ** 0.5 / total, rel=0.05)
    weighted = mixing.mix_sources(rows, weights={"small": 3.0, "big": 1.0}, target_rows=40_000)
    found = {r["source"]: r["count"] for r in weighted.groupBy("source").count().collect()}
    assert found.keys() == {"big", "small"} and found["small"] == pytest.approx(30_000, rel=0.03)
    # Counts follow the Poisson distribution with mean 7.5.
    per_document = weighted.filter("source = 'small'").groupBy("doc_id").count().agg(F.var_pop("count")).first()[0]
    assert per_document == pytest.approx(7.5, rel=0.1)
    assert sorted(map(tuple, weighted.collect())) == sorted(map(tuple, mixing.mix_sources(
        rows.repartition(5), weights={"small": 3.0, "big": 1.0}, target_rows=40_000).collect()))


def test_mixing_odd_rows(spark):
    rows = spark.createDataFrame([(None, None), (None, None), (1, "a"), (1, "a")], "doc_id long, source string")
    assert mixing.mix_sources(rows, target_rows=400).filter("source = 'a'").groupBy("doc_id", "copy").count().filter("count <> 2").count() == 0
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_mixing_rows_without_ids(spark):
    rows = spark.range(5000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 10).alias("source"), F.col("id").alias("_source"))
    mixed = mixing.mix_sources(rows, target_rows=20_000)
    assert mixed.columns == ["doc_id", "source", "_source", "copy"]
    assert [r["count"] for r in mixed.groupBy("source").count().collect()] == pytest.approx([2000] * 10, rel=0.15)


def test_counts_follow_the_inverted_distribution(spark):
    """The same draws by adding up probabilities one after the other."""
    rows = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    found = {r.doc_id: r["count"] for r in mixing.mix_sources(rows, target_rows=1200, seed=3).groupBy("doc_id").count().collect()}
    for doc_id, draw in rows.select("doc_id", F.xxhash64(F.lit(3), "doc_id")).collect():
        uniform, n, p = (draw % 2**64 >> 11) / 2**53, 0, math.exp(-4)
        below = p
        while below <= uniform:
            n += 1
            p *= 4 / n
            below += p
        assert found.get(doc_id, 0) == n


def test_one_document_repeated_very_often(spark):
    begin = time.time()
    assert mixing.mix_sources(spark.createDataFrame([(1, "a")], "doc_id long, source string"), target_rows=60_000).count() == pytest.approx(60_000, rel=0.03)
    assert time.time() - begin < 20


def test_shards_keep_clashing_columns(spark):
    rows = spark.range(20).select("id", F.col("id").alias("_row"), F.col("id").alias("_cell"), F.col("id").alias("row"))
    found = sharding.shuffle_into_shards(rows, 3).collect()
    assert sorted(r.id for r in found) == list(range(20)) and all(r.id == r["_row"] == r["_cell"] == r["row"] for r in found)


@pytest.mark.parametrize("n,shards", [(1003, 7), (3, 5), (0, 4), (1, 1)])
def test_shards_have_exact_sizes_and_gapless_slots(spark, n, shards):
    rows = spark.range(n).select((F.col("id") % 900).alias("doc_id"), F.lit("same").alias("text"), F.lit(None).cast("int").alias("shard"))
    placed = sharding.shuffle_into_shards(rows, shards).collect()
    slots = [sorted(r.slot for r in placed if r.shard == s) for s in range(shards)]
    assert [len(s) for s in slots] == [n // shards + (s < n % shards) for s in range(shards)]
    assert all(s == list(range(len(s))) for s in slots)
    assert sorted(r.doc_id for r in placed) == sorted(i % 900 for i in range(n))


def test_shards_of_many_pieces(spark, monkeypatch):
    """Shards that are sorted in many pieces, from rows that are dealt in many parts."""
    monkeypatch.setattr(sharding, "PIECE_BYTES", 2000)
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 70)
    rows = spark.range(3001).select("id", F.repeat(F.lit("word "), F.col("id").cast("int") % 50).alias("text"))
    found = sharding.shuffle_into_shards(rows, 3).orderBy("shard", "slot").collect()
    assert [(r.shard, r.slot) for r in found] == [(s, i) for s in range(3) for i in range(1001 if s == 0 else 1000)]
    ids = [r.id for r in found]
    assert sorted(ids) == list(range(3001))
    # Neighbours in a random order differ by a third of the ids on average.
    assert sum(abs(a - b) for a, b in zip(ids, ids[1:], strict=False)) / 3000 == pytest.approx(1000, rel=0.1)


def test_equal_rows_spread_over_the_shards(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 4 == 0, -1).otherwise(F.col("id")).alias("doc_id"))
    placed = sharding.shuffle_into_shards(rows, 10).orderBy("shard", "slot").collect()
    copies = [r.shard for r in placed if r.doc_id == -1]
    assert all(60 < copies.count(s) < 140 for s in range(10))
    # One row in four is a copy, so one neighbouring pair in sixteen holds two.
    together = sum(a.doc_id == b.doc_id == -1 for a, b in zip(placed, placed[1:], strict=False))
    assert together == pytest.approx(250, abs=70)


def test_dealt_counts_follow_the_hypergeometric_law():
    cells, parts = np.array([30, 50, 20]), [40, 60]
    draws = np.array([sharding.deal_counts(parts, cells, seed) for seed in range(3000)])
    assert (draws.sum(axis=2) == parts).all() and (draws.sum(axis=1) == cells).all()
    assert draws[:, 0].mean(axis=0) == pytest.approx(cells * 0.4, abs=0.2)
    assert draws[:, 0, 0].var() == pytest.approx(40 * 0.3 * 0.7 * 60 / 99, rel=0.1)
