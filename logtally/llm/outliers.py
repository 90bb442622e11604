"""Quality rules that adapt to what is usual in a language and source.

Two fixed rules catch texts that are too short or mostly repetition. The others
have no fixed limits: a price list is full of symbols, a forum is not. Each text
becomes a vector of statistics, and is dropped when it lies far from the other texts
of its language and source, measured by Mahalanobis distance.

Outliers must not shift what counts as usual. So mean and covariance are minimum
covariance determinant estimates: those of the three quarters of the texts that
lie closest together. They are found by repeated concentration steps. Each step keeps
the texts closest to the last estimate and estimates again, which never makes the
determinant larger. The first estimate uses medians and quartiles.

All work on texts happens in one pass. After it, only seven numbers a text are kept.
Medians, quantiles, means and covariances are combined inside tasks first, so a source
that holds a third of all texts costs one partial row a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.tokens import tokens
from logtally.session import materialize

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Parts that the texts of one group are dealt into for joins.
SALTS = 32

#: The statistics of a text that make up its vector, from counts that :func:`with_statistics` adds.
#: Each comes with the least standard deviation that is taken for granted. Without it, any
#: text with one symbol would stand out where most have none.
FEATURES = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(try_divide(word_chars, n_words))", 0.05),
    "symbols": ("ln(1 + try_divide(10 * n_symbols, n_words))", 0.1),
    "repeated_lines": ("ln(1 + n_dup_lines)", 0.3),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.05),
}

def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, also where ``use`` reads it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, width: int = 5) -> Column:
    """How many words lie in a run of ``width`` words that occurs twice or more in the array ``words``."""
    def covered(runs: Column) -> Column:
        in_order = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return _once(in_order, lambda rows: _once(F.sort_array(F.transform(F.filter(
            rows, lambda row, i: F.coalesce(F.get(rows, i - 1)["run"] == row["run"], F.lit(False))
            | F.coalesce(F.get(rows, i + 1)["run"] == row["run"], F.lit(False))
        ), lambda row: row["at"])), spread))

    def spread(starts: Column) -> Column:
        following = F.slice(starts, F.lit(2), F.size(starts))
        new = F.zip_with(starts, following, lambda at, to: F.least(F.coalesce(to - at, F.lit(width)), F.lit(width)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def of_runs(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0)

    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - width + 1), lambda at: F.xxhash64(F.slice(words, at, F.lit(width)))
    )
    return F.when(F.size(words) > width, _once(runs, of_runs)).otherwise(0)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of ``text``; a null has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return documents.withColumn("_words", tokens(text)).select(
        *documents.columns,
        *[value.cast("long").alias(name) for name, value in {
            "n_words": F.size("_words"),
            "word_chars": F.length(text) - F.regexp_count(text, F.lit(r"\s")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": _once(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
            "n_repeat_words": repeated_words(F.col("_words")),
        }.items()],
    )


def judge_quality(
    documents: DataFrame, core: float = 0.75, steps: int = 4, min_group: int = 100, cutoff: float = 8.0
) -> DataFrame:
    """Every row's ``doc_id``, counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than ten words and texts with more than a
    fifth of their words in repeated runs of five. The rest are dropped where
    ``distance`` exceeds ``cutoff``, in standard deviations of their group.

    The estimates rest on the share ``core`` of each group, after ``steps`` concentration
    steps. Sources with fewer than ``min_group`` texts in a language are judged together,
    and so are languages where these are still fewer. If the last group is too small as well,
    its texts are kept and have no distance. A null ``lang`` or ``source`` is one of its own.
    A null or empty text fails the base rules. Other columns are ignored.
    """
    rows = materialize(with_statistics(documents.select("doc_id", "text", "lang", "source")).drop("text"), "text-counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    groups = materialize(_groups(rows.where(~F.col("base_failed")), min_group), "quality-groups")
    salt = F.pmod(F.hash("doc_id", "n_words"), F.lit(SALTS))
    rows = rows.withColumn("own", F.struct("lang", "source")).withColumn("salt", salt)
    vectors = rows.where(~F.col("base_failed")).join(_salted(groups), ["own", "salt"]).select(
        "group", "salt", *[F.expr(value).alias(name) for name, (value, _) in FEATURES.items()]
    )
    vectors = materialize(vectors.where(F.col("group").isNotNull()), "quality-vectors")
    usual = _usual(vectors, core, steps)
    judged = rows.join(_salted(groups), ["own", "salt"], "left").join(_salted(usual), ["group", "salt"], "left")
    found = judged.select("*", *[F.expr(value).alias(name) for name, (value, _) in FEATURES.items()]).withColumn(
        "distance", F.when(~F.col("base_failed"), F.sqrt(_squared_distance()))
    )
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"),
    )


def _salted(groups: DataFrame) -> DataFrame:
    """A row for every ``salt``, so that a join on it spreads the texts of one group over many tasks."""
    return groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))


def _groups(rows: DataFrame, least: int) -> DataFrame:
    """``own, group``: which texts those of a language and source are judged with; null if too few."""
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.col("n") < least
    sizes = sizes.withColumn("in_lang", F.sum(F.when(small, F.col("n"))).over(Window.partitionBy("lang")))
    left = small & (F.col("in_lang") < least)
    sizes = sizes.withColumn("in_table", F.sum(F.when(left, F.col("n"))).over(Window.partitionBy()))
    none = F.lit(None).cast("string")

    def group(kind: str, lang: Column, source: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), lang.alias("lang"), source.alias("source"))

    return sizes.select(
        F.struct("lang", "source").alias("own"),
        F.when(~small, group("source", F.col("lang"), F.col("source")))
        .when(~left, group("language", F.col("lang"), none))
        .when(F.col("in_table") >= least, group("table", none, none)).alias("group"),
    )


def _squared_distance() -> Column:
    """Squared Mahalanobis distance of a row's features from the estimate beside them.

    ``f_i_j`` is the inverse of the covariance's Cholesky factor.
    """
    off = [F.col(name) - F.col(f"mean_{name}") for name in FEATURES]
    total = F.lit(0.0)
    for i in range(len(off)):
        total += F.pow(sum((F.col(f"f_{i}_{j}") * off[j] for j in range(i + 1)), F.lit(0.0)), 2)
    return total


def _usual(vectors: DataFrame, core: float, steps: int) -> DataFrame:
    """Mean and inverse Cholesky factor of each group's covariance, from the texts closest together."""
    quartiles = vectors.groupBy("group").agg(
        *[F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000).alias(name) for name in FEATURES]
    )
    n = len(FEATURES)
    usual = materialize(quartiles.select(
        "group", *[F.col(name)[1].alias(f"mean_{name}") for name in FEATURES],
        *[(1 / F.greatest((F.col(name)[2] - F.col(name)[0]) / 1.349, F.lit(least)) if i == j else F.lit(0.0))
          .alias(f"f_{i}_{j}") for i, (name, (_, least)) in enumerate(FEATURES.items()) for j in range(i + 1)],
    ), "quality-estimates")
    for _ in range(steps):
        placed = vectors.join(_salted(usual), ["group", "salt"]).select(
            "group", "salt", *FEATURES, _squared_distance().alias("squared")
        )
        radius = placed.groupBy("group").agg(F.percentile_approx("squared", core, 10_000).alias("radius"))
        radius = _salted(materialize(radius, "quality-radius"))
        inside = placed.join(radius, ["group", "salt"]).where(F.col("squared") <= F.col("radius"))
        names = list(FEATURES)
        moments = inside.groupBy("group").agg(
            *[F.avg(name).alias(f"mean_{name}") for name in names],
            *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in range(n) for j in range(i + 1)],
        )
        usual = materialize(_factor(moments), "quality-estimates")
    return usual


def _factor(moments: DataFrame) -> DataFrame:
    """Replace covariances ``c_i_j`` by the inverse ``f_i_j`` of their Cholesky factor ``l_i_j``.

    The least variances are added first, so texts that agree in a statistic give no singular matrix.
    """
    least = [least for _, least in FEATURES.values()]
    for i in range(len(least)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + least[i] ** 2) if i == j else rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    for i in range(len(least)):
        for j in range(i + 1):
            below = sum((F.col(f"l_{i}_{k}") * F.col(f"f_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            value = (1 / F.col(f"l_{i}_{i}")) if i == j else -below / F.col(f"l_{i}_{i}")
            moments = moments.withColumn(f"f_{i}_{j}", value)
    return moments.select("group", *[c for c in moments.columns if c.startswith(("mean_", "f_"))])
