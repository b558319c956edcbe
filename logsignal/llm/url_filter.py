"""URL filter: explicit rules first, gradient-boosted trees for the rest.

A rule is a host and a path prefix with a verdict; it covers the host and its
subdomains, and the longest fitting rule wins. URLs that a rule decides are the
labelled examples from which the trees learn to judge the others by lexical
features: lengths, depth, digits, entropy, parameters, and how URLs with the
same host suffix and the same first directory were judged.

Everything runs on SQL functions and Spark ML. At most ``sample_rows`` different
labelled URLs, those with the smallest hashes, are used to fit the trees; the suffix
and directory statistics come from all labelled rows. While the trees are fitted, a row's
own fold is left out of its statistics, so that they cannot give its label away.

Edge cases: a null URL, or one without ``://``, has an empty host and path, fits
no rule and is judged by the trees. Unless the rules give examples of both
verdicts, URLs without a rule are allowed. Repeated URLs are judged alike. Input
columns that carry the name of a result column are replaced.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.llm.columns import ascii_lower
from logsignal.session import scratch_path

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
RESULTS = ["host", "path", "rule", "verdict"]
LEXICAL = ["url_chars", "host_chars", "path_chars", "host_parts", "depth", "digit_share", "hyphens", "parameters",
           "secure", "entropy"]
LEARNED = ["suffix_blocked", "directory_blocked"]
FOLDS = 5
FEW_ROWS = 20  # a group's blocked share counts as much as one half when it has so many labelled rows


def with_host_and_path(pages: DataFrame, url_col: str) -> DataFrame:
    """Add ``host`` and ``path``, both empty without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    after = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": ascii_lower(host), "path": path})


def matching_rule(rules=RULES):
    """The longest rule that fits ``host`` and ``path``, and its verdict; null without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        suffix, slash, prefix = text.partition("/")
        fits = ((F.col("host") == suffix) | F.endswith(F.col("host"), F.lit("." + suffix))) & F.startswith(
            F.col("path"), F.lit(slash + prefix))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _groups() -> dict:
    """The host's last label and the path's first directory."""
    return {"suffix": F.substring_index("host", ".", -1), "directory": F.regexp_extract("path", "^/([^/]*)/", 1)}


def lexical_features(pages: DataFrame, url_col: str) -> DataFrame:
    """Add the ``LEXICAL`` features, the host's last label and the path's first directory."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    size = F.char_length(url)

    def without(text, gone: str):
        return F.char_length(F.replace(text, F.lit(gone)))

    letters = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(
        -((size - F.char_length(F.replace(url, c))) / size) * F.ln((size - F.char_length(F.replace(url, c))) / size)))
    numbers = {
        "url_chars": size, "host_chars": F.char_length("host"), "path_chars": F.char_length("path"),
        "host_parts": F.char_length("host") - without(F.col("host"), "."),
        "depth": F.char_length("path") - without(F.col("path"), "/"),
        "digit_share": F.char_length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(size, F.lit(1)),
        "hyphens": size - without(url, "-"),
        "parameters": F.when(F.instr(url, "?") > 0, 1 + size - without(url, "&")).otherwise(0),
        "secure": F.startswith(url, F.lit("https:")).cast("int"), "entropy": F.when(size > 0, entropy).otherwise(0.0),
    }
    return pages.withColumns({k: v.cast("double") for k, v in numbers.items()} | _groups())


def _judged_groups(examples: DataFrame) -> DataFrame:
    """How many labelled rows each suffix and directory has, and how many of them are blocked: in all and by fold.

    Copies of a URL are dealt over the folds. The table is stored, so Spark knows its size
    when it plans the joins with it.
    """
    blocked = (F.col("_by_rule") == "block").cast("long")
    shares = [F.floor(F.col("_copies") / FOLDS) + (F.pmod(F.lit(f) - F.col("_fold"), F.lit(FOLDS)) < F.col("_copies") % FOLDS).cast("long")
              for f in range(FOLDS)]
    groups = F.explode(F.create_map(*[part for name, value in _groups().items() for part in (F.lit(name), value)])).alias("kind", "value")
    path = scratch_path(examples.sparkSession, "judged-groups")
    examples.select(groups, blocked.alias("blocked"), "_copies", *[s.alias(f"f{i}") for i, s in enumerate(shares)]).groupBy("kind", "value").agg(
        F.sum("_copies").alias("rows"), F.sum(F.col("_copies") * F.col("blocked")).alias("blocked_rows"),
        F.array(*[F.sum(f"f{i}") for i in range(FOLDS)]).alias("fold_rows"),
        F.array(*[F.sum(F.col(f"f{i}") * F.col("blocked")) for i in range(FOLDS)]).alias("fold_blocked")).write.parquet(path)
    return examples.sparkSession.read.parquet(path)


def _with_shares(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """Add the ``LEARNED`` features: the blocked share of each row's groups outside its own ``_fold``, drawn to one half where rows are few."""
    for kind in _groups():
        def outside(total: str, by_fold: str):
            return F.col(total) - F.coalesce(F.get(by_fold, F.col("_fold")), F.lit(0))

        share = (outside("blocked_rows", "fold_blocked") + FEW_ROWS / 2) / (outside("rows", "fold_rows") + FEW_ROWS)
        known = judged.filter(F.col("kind") == kind).drop("kind").withColumnRenamed("value", kind)
        rows = rows.join(known, kind, "left").withColumn(f"{kind}_blocked", F.coalesce(share, F.lit(0.5))).drop(
            "rows", "blocked_rows", "fold_rows", "fold_blocked")
    return rows


def judge_urls(pages: DataFrame, url_col: str = "url", rules=RULES, sample_rows: int = 20_000, trees: int = 10,
               depth: int = 4) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row."""
    source = pages.drop(*[c for c in RESULTS if c != url_col])
    rule, by_rule = matching_rule(rules)
    ruled = with_host_and_path(source, url_col).withColumns({"rule": rule, "_by_rule": by_rule})
    examples = ruled.filter("_by_rule is not null").groupBy(F.col(url_col).alias("_url"), "host", "path", "_by_rule").agg(
        F.count("*").alias("_copies")).withColumn("_fold", F.pmod(F.xxhash64("_url"), F.lit(FOLDS)).cast("int"))
    picked = examples.orderBy(F.xxhash64("_url"), "_url").limit(sample_rows)
    labelled = lexical_features(picked, "_url").withColumn("label", (F.col("_by_rule") == "block").cast("double")).persist()
    try:
        if labelled.select("label").distinct().count() < 2:
            return ruled.select(*source.columns, "host", "path", "rule",
                                F.coalesce("_by_rule", F.lit("allow")).alias("verdict"))
        judged = _judged_groups(examples)
        assemble = VectorAssembler(inputCols=LEXICAL + LEARNED, outputCol="_features").transform

        def features(rows: DataFrame) -> DataFrame:
            return assemble(_with_shares(rows, judged))

        # Each example counts twice, once as if its groups were new: so the trees also learn to judge without them.
        new_groups = assemble(labelled.withColumns(dict.fromkeys(LEARNED, F.lit(0.5))))
        model = GBTClassifier(featuresCol="_features", maxIter=trees, maxDepth=depth, seed=5).fit(
            features(labelled).select("_features", "label").unionByName(new_groups.select("_features", "label")))
    finally:
        labelled.unpersist()
    return _with_verdicts(ruled, source.columns, url_col, features, model)


def _with_verdicts(ruled: DataFrame, columns: list[str], url_col: str, features, model: GBTClassificationModel) -> DataFrame:
    # Rows travel in a struct, so no column of theirs can clash with a feature.
    kept = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row")
    rows = ruled.select(kept, F.col(url_col).alias("_url"), "host", "path", "rule", "_by_rule", F.lit(None).cast("int").alias("_fold"))
    model.setPredictionCol("_blocked").setProbabilityCol("").setRawPredictionCol("")
    judged = model.transform(features(lexical_features(rows, "_url")))
    return judged.select("_row.*", "host", "path", "rule", F.coalesce(
        "_by_rule", F.when(F.col("_blocked") == 1, "block").otherwise("allow")).alias("verdict"))
