"""Quality rules with DataFrame functions: fixed limits first, then robust outliers of each language and source.

A text's statistics become a vector of shares and a log word length. For every language and source a
minimum-covariance-determinant estimate describes the usual vector: the mean and covariance of the most
central part of the rows, found by concentration steps. Each step is one aggregation of moments per
group and distance bin, so no group's rows meet in one task, however large the group is. A text whose
Mahalanobis distance from its group is too large is rejected.
"""

from __future__ import annotations

from functools import reduce
from math import sqrt
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.workspace import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5

#: Share of a group's rows that the estimate describes; up to the rest may be spoiled without moving it.
CENTRAL_SHARE = 0.75

#: A usual text lies beyond the limit with this probability if the vectors are normally distributed.
TAIL = 1e-6

#: Languages and sources with fewer rows share one estimate per language, and small languages one for all.
LEAST_ROWS = 500

#: The least standard deviation of each statistic, so that one that is zero in nearly all rows can't make a small value fatal.
LEAST_SPREAD = {"word_length": 0.06, "symbols": 0.1, "copied_lines": 0.15, "repeats": 0.12, "capitals": 0.08}

_STEPS = 12
_BINS_PER_DOUBLING = 8


def _repeated_words(words: Column, hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs more than once in ``hashes``."""
    marked = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

    def places(s: Column) -> Column:
        def again(k: Column) -> Column:
            here = F.get(s, k).x
            return (here == F.get(s, k - 1).x) | (here == F.get(s, k + 1).x)

        return F.sort_array(F.transform(F.filter(F.sequence(F.lit(0), F.size(s) - 1), again), lambda k: F.get(s, k).i))

    def covered(p: Column) -> Column:
        gaps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW_WORDS), x - F.coalesce(F.get(p, k - 1), x - WINDOW_WORDS)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    # One-element arrays bind the sorted windows and the places, so each is worked out once a text.
    found = F.transform(F.transform(F.array(marked), places), covered)
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found[0]).otherwise(0)


def text_statistics(documents: DataFrame) -> DataFrame:
    """The rows without their text, with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_capitals``.

    Null counts as a text without words. Columns of the input with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select("doc_id", "lang", "source", "text", words.alias("words"), lines.alias("lines"))
    window = F.transform("words", lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, WINDOW_WORDS))))
    hashed = split.select("*", F.slice(window, 1, F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(0))).alias("hashes"))

    def kept_characters(others: str) -> Column:
        return F.length(F.regexp_replace(text, others, "")).cast("long")

    return hashed.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        kept_characters(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("hashes")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        kept_characters(r"\P{Lu}+").alias("n_capitals"),
    )


def _vector() -> dict[str, Column]:
    """The transformed statistics; square roots spread out small shares."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "copied_lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "capitals": F.sqrt(F.col("n_capitals") / F.greatest("word_chars", F.lit(1))),
    }


def _inverse(matrix: Column, size: int) -> Column:
    """Inverse and determinant of a positive definite matrix, by sweeping one diagonal element after the other."""

    def sweep(state: Column, k: Column) -> Column:
        m = state.m
        pivot = F.get(F.get(m, k), k)

        def cell(i: Column, j: Column, v: Column) -> Column:
            row, column = F.get(F.get(m, k), j), F.get(F.get(m, i), k)
            swept = F.when((i == k) & (j == k), -1 / pivot).when(i == k, row / pivot).when(j == k, column / pivot)
            return swept.otherwise(v - row * column / pivot)

        return F.struct(F.transform(m, lambda r, i: F.transform(r, lambda v, j: cell(i, j, v))).alias("m"), (state.det * pivot).alias("det"))

    swept = F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), F.struct(matrix.alias("m"), F.lit(1.0).alias("det")), sweep)
    return F.struct(F.transform(swept.m, lambda r: F.transform(r, lambda v: -v)).alias("precision"), swept.det.alias("det"))


def _with_distance(rows: DataFrame, estimates: DataFrame, names: list[str]) -> DataFrame:
    """The rows with ``distance``, the squared Mahalanobis distance from their group's estimate."""
    joined = rows.join(estimates, "part")
    apart = [F.col(name) - F.col("mean")[i] for i, name in enumerate(names)]
    terms = [apart[i] * apart[j] * F.col("precision")[i][j] * (1 if i == j else 2) for i in range(len(names)) for j in range(i + 1)]
    return joined.select(*rows.columns, *(c for c in estimates.columns if c not in ("part", "mean", "precision")), F.greatest(reduce(add, terms), F.lit(0.0)).alias("distance"))


def _concentrate(rows: DataFrame, estimates: DataFrame, names: list[str]) -> DataFrame:
    """One concentration step: mean and covariance of each group's most central rows by the earlier estimate.

    Moments are summed per distance bin; the bin in which the share is reached counts in part.
    """
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    spot = F.floor(F.log2(F.col("distance") + 1e-3) * _BINS_PER_DOUBLING).alias("bin")
    sums = [F.sum(name) for name in names] + [F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]
    bins = _with_distance(rows, estimates.select("part", "mean", "precision"), names).groupBy("part", spot).agg(F.count("*").alias("n"), F.array(*sums).alias("sums"))
    ordered = bins.groupBy("part").agg(F.sum("n").alias("rows"), F.sort_array(F.collect_list(F.struct("bin", "n", "sums"))).alias("bins"))

    def take(state: Column, b: Column) -> Column:
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (state.left / b.n)))
        return F.struct((state.left - b.n * part).alias("left"), F.zip_with(state.sums, b.sums, lambda x, y: x + part * y).alias("sums"))

    central = F.col("rows") * CENTRAL_SHARE
    start = F.struct(central.alias("left"), F.array_repeat(F.lit(0.0), len(sums)).alias("sums"))
    means = ordered.select("part", F.transform(F.aggregate("bins", start, take).sums, lambda x: x / central).alias("m"))

    def covariance(i: int, j: int) -> Column:
        cross = F.col("m")[len(names) + pairs.index((max(i, j), min(i, j)))] - F.col("m")[i] * F.col("m")[j]
        return F.greatest(cross, F.lit(0.0)) + LEAST_SPREAD[names[i]] ** 2 if i == j else cross

    matrix = F.array(*(F.array(*(covariance(i, j) for j in range(len(names)))) for i in range(len(names))))
    inverted = means.select("part", F.slice("m", 1, len(names)).alias("mean"), _inverse(matrix, len(names)).alias("inverted"))
    return inverted.select("part", "mean", "inverted.precision", "inverted.det")


def central_estimates(rows: DataFrame, names: list[str]) -> DataFrame:
    """``part, mean, precision, scale`` per group: the minimum-covariance-determinant estimate.

    It starts from medians and quartile ranges and ends when no group's determinant falls any more.
    """
    spark = rows.sparkSession
    quartiles = rows.groupBy("part").agg(*(F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in names))
    spread = [F.greatest((F.col(name)[2] - F.col(name)[0]) / 1.349, F.lit(LEAST_SPREAD[name])) for name in names]
    diagonal = F.array(*(F.array(*(1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for j in range(len(names)))) for i in range(len(names))))
    estimates = quartiles.select("part", F.array(*(F.col(name)[1] for name in names)).alias("mean"), diagonal.alias("precision"), F.lit(float("inf")).alias("det"))
    for _ in range(_STEPS):
        latest = stored(spark, _concentrate(rows, estimates, names), "estimates")
        falling = latest.join(estimates.select("part", F.col("det").alias("before")), "part").where("det < 0.999 * before")
        estimates = latest
        if falling.isEmpty():
            break
    # Distances of the central rows alone are too small; the median row of a normal group sets the scale right.
    median = _with_distance(rows, estimates, names).groupBy("part").agg(F.percentile_approx("distance", 0.5).alias("median"))
    return stored(spark, estimates.join(median, "part").select("part", "mean", "precision", F.greatest(F.col("median") / _chi_square(0.5, len(names)), F.lit(1.0)).alias("scale")), "estimates")


def _chi_square(share: float, freedom: int) -> float:
    """The chi-square value below which ``share`` lies (Wilson and Hilferty's approximation)."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(share) * sqrt(part)) ** 3


def apply_quality_rules(documents: DataFrame, least_words: int = 10, most_repeated: int = 20, tail: float = TAIL) -> DataFrame:
    """The statistics of every row, with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` holds for fewer than ``least_words`` words, or more than ``most_repeated`` percent of
    words in repeated windows. Such rows don't shape the estimates and have no ``distance``. Rows with null or
    rare languages or sources are compared with all of their language, or with all rows. Repeated rows
    and null ids stay as they are; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = stored(spark, text_statistics(documents).select("*", failed.alias("base_failed"), *(c.alias(n) for n, c in _vector().items())), "statistics")
    names = list(LEAST_SPREAD)

    sizes = rows.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    n_lang = F.sum("n").over(Window.partitionBy("lang"))
    source_part, lang_part = F.xxhash64("lang", F.lit(1), "source"), F.xxhash64("lang")
    part = F.when(F.col("n") >= LEAST_ROWS, source_part).when(n_lang >= LEAST_ROWS, lang_part).otherwise(0)
    shared = sizes.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), part.alias("part"))
    shared = stored(spark, shared, "parts")
    same = rows.lang.eqNullSafe(shared.of_lang) & rows.source.eqNullSafe(shared.of_source)
    grouped = stored(spark, rows.where("not base_failed").join(shared, same).drop("of_lang", "of_source"), "grouped")

    far = F.col("distance") / F.col("scale")
    estimates = central_estimates(grouped.select("part", *names), names)
    judged = _with_distance(grouped, estimates.select("part", "mean", "precision", "scale"), names).withColumn("distance", far)
    judged = judged.select(*rows.columns, "distance", (F.col("distance") <= _chi_square(1 - tail, len(names))).alias("kept"))
    return judged.unionByName(rows.where("base_failed").select("*", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))).drop(*names)
