"""Quality rules for documents: fixed limits, and robust multivariate outliers.

Documents that pass the fixed limits are compared with others of their
language and source; where these are few, with all of their language, or else
with the whole corpus. The minimum covariance determinant gives the centre and
shape of each group's statistics from its most central part, so that junk
does not widen what counts as usual; documents far from the centre by
Mahalanobis distance are rejected. Everything is DataFrame aggregates and
expressions; the groups' estimates come from mergeable partial aggregates,
however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.sources import saved, small_enough

SPACE = r"[ \t-\r]+"
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Share of a group that its centre and shape are estimated from, and steps towards the most compact such part.
CENTRAL_SHARE, STEPS = 0.75, 3
#: Median of chi-squared with three degrees of freedom, which distances are scaled to.
CHI2_MEDIAN = 2.366
#: Statistics of sound texts have longer tails than normal ones (very short and very long texts), so the limit is wide.
MOST_DISTANCE = 150.0
#: Groups of fewer documents have no reliable shape; theirs is that of a wider group.
LEAST_GROUP = 50
#: Added to variances, in squared log units, so that a statistic that hardly varies rejects only clear departures.
LEAST_VARIANCE = 0.01
MEASURES = ("log_words", "log_word_length", "log_symbols")


def document_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to each row; a null text counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.withColumn("_text", text).withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    none = F.array().cast("array<bigint>")
    windows = F.when(
        F.size("_words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))),
    ).otherwise(none)
    rows = rows.withColumn("_windows", windows).withColumn("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows"))
    pairs = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_sorted", F.when(F.col("_repeats"), pairs).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))

    def repeated(x: Column, i: Column) -> Column:
        before = F.get("_sorted", i - 1)["h"]
        after = F.get("_sorted", i + 1)["h"]
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

    starts = F.sort_array(F.transform(F.filter("_sorted", repeated), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, at: F.struct((done["words"] + WINDOW - F.greatest(done["end"] - at, F.lit(0))).alias("words"), (at + WINDOW).alias("end")),
        lambda done: done["words"].cast("long"),
    )
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return (
        rows.withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.char_length(F.regexp_replace("_text", SPACE, "")).cast("long"))
        .withColumn("n_symbols", F.char_length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", covered)
        .drop("_text", "_words", "_windows", "_repeats", "_sorted", "_lines")
    )


def _estimates(central: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Centre and shape of each group: means m0.., and the factors l10.., d0.. of the covariance (L D L')."""
    n = len(MEASURES)
    found = central.groupBy(*groups).agg(
        *(F.avg(x).alias(f"m{i}") for i, x in enumerate(MEASURES)),
        *(F.covar_pop(MEASURES[i], MEASURES[j]).alias(f"c{i}{j}") for i in range(n) for j in range(i + 1)),
    )
    for j in range(n):
        spread = reduce(add, (F.col(f"l{j}{k}") ** 2 * F.col(f"d{k}") for k in range(j)), F.lit(0.0))
        found = found.withColumn(f"d{j}", F.greatest(F.col(f"c{j}{j}") - spread, F.lit(0.0)) + LEAST_VARIANCE)
        for i in range(j + 1, n):
            shared = reduce(add, (F.col(f"l{i}{k}") * F.col(f"l{j}{k}") * F.col(f"d{k}") for k in range(j)), F.lit(0.0))
            found = found.withColumn(f"l{i}{j}", (F.col(f"c{i}{j}") - shared) / F.col(f"d{j}"))
    return found


def _with_distance(rows: DataFrame, estimates: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add each row's squared Mahalanobis distance from its group's centre."""
    near = rows.join(small_enough(estimates, 300), list(groups), "left")
    terms = []
    for i, x in enumerate(MEASURES):
        off = F.col(x) - F.col(f"m{i}")
        for k in range(i):
            off = off - F.col(f"l{i}{k}") * F.col(f"_y{k}")
        near = near.withColumn(f"_y{i}", off)
        terms.append(F.col(f"_y{i}") ** 2 / F.col(f"d{i}"))
    return near.withColumn("distance", reduce(add, terms)).select(*rows.columns, "distance")


def robust_distances(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Squared robust distance of each row from its group, scaled to chi-squared.

    The first centre is the median of each measure. Each step then estimates
    from the rows nearest to the last centre, which lowers the determinant.
    """
    middle = saved(rows.groupBy(*groups).agg(*(F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(MEASURES))))
    start = rows.join(small_enough(middle, 100), list(groups))
    off = reduce(add, (F.abs(F.col(x) - F.col(f"m{i}")) for i, x in enumerate(MEASURES)))
    measured = start.withColumn("distance", off).select(*rows.columns, "distance")
    for _ in range(STEPS):
        limits = saved(measured.groupBy(*groups).agg(F.percentile_approx("distance", CENTRAL_SHARE).alias("limit")))
        central = measured.join(small_enough(limits, 100), list(groups)).where("distance <= limit")
        measured = _with_distance(rows, saved(_estimates(central, groups)), groups)
    scale = saved(measured.groupBy(*groups).agg(F.percentile_approx("distance", 0.5).alias("median")))
    scaled = F.col("distance") * CHI2_MEDIAN / F.greatest("median", F.lit(CHI2_MEDIAN / 4))
    return measured.join(small_enough(scale, 100), list(groups), "left").withColumn("distance", scaled).select(*rows.columns, "distance")


def pooled_distances(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Robust distance of each row from the narrowest of its groups that has LEAST_GROUP rows.

    Wider groups leave out the last of ``groups``, then the one before, up to
    all rows together. The distance is null only if all rows are too few.
    """

    def wider(group: str) -> Column:
        return F.explode(F.transform(F.sequence(F.lit(0), F.size(group)), lambda n: F.slice(group, 1, n))).alias("_pool")

    rows = rows.withColumn("_group", F.array(*groups))
    sizes = saved(rows.groupBy("_group").agg(F.count(F.lit(1)).alias("n"))).select("_group", "n", wider("_group"))
    large = sizes.groupBy("_pool").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_GROUP).select("_pool")
    own = saved(sizes.join(large, "_pool").groupBy("_group").agg(F.max_by("_pool", F.size("_pool")).alias("_own")))
    if own.isEmpty():
        return rows.drop("_group").withColumn("distance", F.lit(None).cast("double"))
    used = saved(own.select(F.col("_own").alias("_pool")).distinct())
    members = rows.join(small_enough(own, 200), "_group").select("*", wider("_group")).join(small_enough(used, 100), "_pool", "left_semi")
    return robust_distances(saved(members), ["_pool"]).where("_pool = _own").drop("_group", "_own", "_pool")


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Judge every document: its id, statistics, base_failed, distance and kept.

    A document fails with fewer than MIN_WORDS words, or with more than
    MAX_REPEATED_PERCENT percent of its words in repeated windows of WINDOW
    words. The others are kept unless they lie far from their group, or from
    a wider one if it is small; null groups form one of their own. With fewer
    than LEAST_GROUP others in all there is nothing to compare with, and they
    are kept. Repeated rows are judged alike. Other
    columns are not read.
    """
    keys = [f"_group{i}" for i in range(len(groups))]
    named = docs.select(
        F.col(id_column).alias("_id"),
        F.col(text_column).cast("string").alias("_body"),
        *(F.coalesce(F.col(g).cast("string"), F.lit("")).alias(k) for g, k in zip(groups, keys)),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = saved(document_statistics(named, "_body").drop("_body").withColumn("base_failed", failed))
    passed = (
        counted.where("not base_failed")
        .withColumn("log_words", F.log("n_words"))
        .withColumn("log_word_length", F.log(F.col("word_chars") / F.col("n_words")))
        .withColumn("log_symbols", F.log1p(100 * F.col("n_symbols") / F.col("n_words")))
    )
    judged = pooled_distances(passed, keys).drop(*MEASURES)
    rest = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MOST_DISTANCE)
    return judged.unionByName(rest).withColumn("kept", kept).withColumnRenamed("_id", id_column).drop(*keys)
