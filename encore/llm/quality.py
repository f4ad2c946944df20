"""Reject documents whose text statistics are far from their group's.

A text's statistics (length, word length, symbols, repeated lines, repeated
passages) form a vector.  For each language and source the minimum covariance
determinant gives a centre and a spread that outliers cannot pull: from robust
starting values, it repeats taking the half of the documents nearest to the
centre and computing centre and covariance from those.  Documents far from the
centre in Mahalanobis distance are rejected.

Everything is built-in expressions and aggregates.  A group of any size costs a
few partial aggregates for each round, never a task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frames import stored
from encore.sources.tables import read_table

_SPACES = " \\t-\\r"
_WINDOW = 5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks")
#: Smaller groups share an estimate with the other small groups of their language.
MIN_GROUP = 100
#: Squared distance, in units where the group's median is that of a normal
#: distribution, above which a document is an outlier.
LIMIT = 60.0
#: Variance that every statistic has at least, so that a group in which a
#: statistic never varies still gives finite distances.
_FLOOR = (0.05, 0.0005, 0.0005, 0.05, 0.005)
_PRIOR = 50


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with the counts of ``STATISTICS`` (bigint).

    A word is a run of characters other than space, tab and line ends.
    ``word_chars`` counts the characters in words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that repeat an earlier
    one, and ``n_repeat_words`` the words in five-word windows that occur twice or
    more; ``n_marks`` counts the characters other than letters and digits in
    words.  A NULL text has no words.  Columns with these names are replaced.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", *STATISTICS)]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct(*others).alias("others"),
        F.array_remove(F.split(text, f"[{_SPACES}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACES}]")).alias("lines"),
    )
    # Arrays are columns of their own, so that each is computed once.
    rows = rows.select(
        "others",
        F.size("words").alias("n"),
        F.array_join("words", "").alias("joined"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    window = lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(_WINDOW)))
    starts = F.when(F.col("n") >= _WINDOW, F.sequence(F.lit(0), F.greatest(F.col("n") - _WINDOW, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    rows = rows.select(
        "others", "n", "dup_lines", F.length("joined").alias("chars"), F.regexp_count("joined", F.lit("[#*$%&|<>]")).alias("symbols"),
        F.regexp_count("joined", F.lit("[^\\p{L}\\p{N}]")).alias("marks"),
        F.transform(starts, window).alias("windows"),
    )
    # Most texts repeat no window; only the others sort theirs.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.select("others", "n", "dup_lines", "chars", "symbols", "marks", F.when(repeats, ordered).alias("ordered"))
    twin = lambda x, i: (x["h"] == F.get("ordered", i - 1)["h"]) | (x["h"] == F.get("ordered", i + 1)["h"])
    found = F.filter("ordered", lambda x, i: F.coalesce(twin(x, i), (x["h"] == F.get("ordered", i + 1)["h"]), (x["h"] == F.get("ordered", i - 1)["h"]), F.lit(False)))
    rows = rows.select("others", "n", "dup_lines", "chars", "symbols", "marks", F.array_sort(F.transform(found, lambda x: x["i"])).alias("at"))
    # Each window covers its words up to the next repeated window.
    covered = F.transform("at", lambda x, i: F.least(F.coalesce(F.get("at", i + 1) - x, F.lit(_WINDOW)), F.lit(_WINDOW)))
    repeat_words = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0))
    counts = (F.col("n"), F.col("chars"), F.col("symbols"), F.col("dup_lines"), repeat_words, F.col("marks"))
    return rows.select("others.*", *(c.cast("bigint").alias(name) for c, name in zip(counts, STATISTICS, strict=True)))


def _vector() -> list[Column]:
    """The statistics as numbers that are roughly normal in ordinary text.

    Averages start from ``_PRIOR`` ordinary words, as those of short texts
    would vary more than those of long ones.
    """
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [
        F.log(n),
        F.log((F.col("word_chars") + 5 * _PRIOR) / (n + _PRIOR)),
        F.log1p((F.col("n_marks") + 0.2 * _PRIOR) / (n + _PRIOR)),
        F.log1p(F.col("n_dup_lines").cast("double")),
        F.col("n_repeat_words") / n,
    ]


def _distances(rows: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """``rows`` with ``d``, the squared Mahalanobis distance to their group.

    ``groups`` has centre ``m0..`` and covariance ``c00, c10, c11..`` of each.
    """
    # Cholesky factor of each covariance, then forward substitution.
    for i in range(size):
        for j in range(i + 1):
            left = F.col(f"c{i}{j}")
            for k in range(j):
                left = left - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(F.greatest(left, F.lit(1e-9))) if i == j else left / F.col(f"l{j}{j}"))
    factor = [f"l{i}{j}" for i in range(size) for j in range(i + 1)]
    near = rows.join(groups.select("lang_key", "source_key", *(f"m{i}" for i in range(size)), *factor), ["lang_key", "source_key"])
    for i in range(size):
        left = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            left = left - F.col(f"l{i}{k}") * F.col(f"y{k}")
        near = near.withColumn(f"y{i}", left / F.col(f"l{i}{i}"))
    return near.withColumn("d", sum(F.col(f"y{i}") * F.col(f"y{i}") for i in range(size))).select(*rows.columns, "d")


def reject_outliers(stats: DataFrame, steps: int = 4, limit: float = LIMIT) -> DataFrame:
    """``stats`` with ``distance`` and ``outlier``, by group of ``lang`` and ``source``.

    ``stats`` has ``lang``, ``source`` and the columns of ``STATISTICS``.  NULL
    languages and sources are groups of their own.  ``steps`` concentration steps
    follow the start from medians; none of them can raise the determinant.
    """
    size = len(_FLOOR)
    keys = ["lang_key", "source_key"]
    lang, source = F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))
    rows = stats.select(F.struct(*stats.columns).alias("stats"), lang.alias("lang_key"), source.alias("source_key"), *(x.alias(f"x{i}") for i, x in enumerate(_vector())))
    small = rows.groupBy(*keys).agg((F.count(F.lit(1)) < MIN_GROUP).alias("small"))
    rows = rows.join(small, keys).withColumn("source_key", F.when(F.col("small"), F.lit("\x00")).otherwise(F.col("source_key"))).drop("small")
    middle = lambda c: F.percentile_approx(c, 0.5, 10_000)
    centre = rows.groupBy(*keys).agg(*(middle(f"x{i}").alias(f"m{i}") for i in range(size)))
    wide = rows.join(centre, keys).groupBy(*keys).agg(
        *(F.first(f"m{i}").alias(f"m{i}") for i in range(size)), *(middle(F.abs(F.col(f"x{i}") - F.col(f"m{i}"))).alias(f"s{i}") for i in range(size))
    )
    # A normal distribution's deviation is 1.4826 times its median deviation.
    spread = [(F.pow(F.col(f"s{i}") * 1.4826, 2) + _FLOOR[i] if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)]
    groups = stored(wide.select(*keys, *(f"m{i}" for i in range(size)), *spread))
    for _ in range(steps):
        near = _distances(rows, groups, size)
        half = near.groupBy(*keys).agg(middle("d").alias("half"))
        chosen = near.join(half, keys).where("d <= half")
        covariance = [(F.covar_pop(f"x{i}", f"x{j}") + (_FLOOR[i] if i == j else 0.0)).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)]
        groups = stored(chosen.groupBy(*keys).agg(*(F.avg(f"x{i}").alias(f"m{i}") for i in range(size)), *covariance))
    near = _distances(rows, groups, size)
    # The nearest half understates the spread; its median distance says by how much.
    normal = size * (1 - 2 / (9 * size)) ** 3
    scale = near.groupBy(*keys).agg((F.greatest(middle("d"), F.lit(normal / 4)) / normal).alias("scale"))
    distance = F.col("d") / F.col("scale")
    return near.join(scale, keys).select("stats.*", distance.alias("distance"), (distance > limit).alias("outlier"))


def quality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge all documents: two base rules, then the outlier test of their group."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang", "source")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = reject_outliers(stored(text_statistics(docs)))
    return judged.select("doc_id", *STATISTICS[:5], failed.alias("base_failed"), (~failed & ~F.col("outlier")).alias("kept"), "distance")
