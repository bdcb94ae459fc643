"""Quality rules: counts of a text, plain limits on them, and robust outliers.

What is usual differs by language and source, and junk must not shift what
counts as usual. So for each group the minimum covariance determinant is
estimated: mean and covariance of the three quarters of its documents that lie
closest together, found by steps that each keep the documents closest to the
last estimate. A document far from its group by Mahalanobis distance is
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.expressions import let
from tidewater.llm.joins import broadcast_if_small
from tidewater.session import checkpoint_root

#: Share of a group's documents that the estimate rests on.
CORE = 0.75
STEPS = 3
#: A group of so many documents counts as much as the larger group around it: source and language, language, all.
EQUAL_SIZE = 200
#: Median and limit of the squared distance: the 0.5 and 0.999 quantiles of a chi-squared variable with four degrees of freedom.
MEDIAN, LIMIT = 3.357, 18.467
#: Least standard deviation of each feature: smaller differences are never odd. Each is low enough for its feature to pass the limit alone.
LEAST_SPREAD = (0.05, 0.3, 0.4, 0.8)
_N = len(LEAST_SPREAD)


def _repeated_words(words: Column) -> Column:
    """Words in runs of three that occur twice or more."""
    runs = let(words, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda a: F.array_sort(F.transform(
            F.filter(a, lambda x, j: x["h"].eqNullSafe(F.get(a, j + 1)["h"]) | x["h"].eqNullSafe(F.get(a, j - 1)["h"])), lambda x: x["i"])))
        return let(again, lambda p: F.aggregate(F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))), F.lit(0), lambda s, x: s + x))

    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by its counts, all bigint; 0 for a null text.

    Words are runs of characters other than space and tab to carriage return.
    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of three that occur twice or more.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rest = [c for c in docs.columns if c != "text"]
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    return docs.select(*rest, let(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"), F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        _repeated_words(w).cast("bigint").alias("n_repeat_words"))).alias("_w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")).select(
        *rest, "_w.n_words", "_w.word_chars", "n_symbols", "n_dup_lines", "_w.n_repeat_words")


def _features() -> list[Column]:
    """Counts on scales where usual texts spread evenly."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda c: F.log1p(100 * F.col(c) / n)
    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n), share("n_symbols"), share("n_dup_lines"), share("n_repeat_words")]


def _whitening(cov: list[list[Column]]) -> list[list[Column]]:
    """The inverse of the Cholesky factor of a covariance matrix, entry by entry."""
    low: list[list[Column]] = [[F.lit(0.0)] * _N for _ in range(_N)]
    for i in range(_N):
        for j in range(i + 1):
            rest = cov[i][j]
            for k in range(j):
                rest = rest - low[i][k] * low[j][k]
            low[i][j] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / low[j][j]
    out: list[list[Column]] = [[F.lit(0.0)] * _N for _ in range(_N)]
    for j in range(_N):
        out[j][j] = 1 / low[j][j]
        for i in range(j + 1, _N):
            out[i][j] = -sum((low[i][k] * out[k][j] for k in range(j, i)), F.lit(0.0)) / low[i][i]
    return out


def _distance(mean: Column | None = None, white: Column | None = None) -> Column:
    """Squared distance of the features ``x`` from an estimate, by default that in the columns ``mean`` and ``white``."""
    mean, white = F.col("mean") if mean is None else mean, F.col("white") if white is None else white
    return sum((F.pow(sum(((F.col("x")[j] - mean[j]) * white[i * _N + j] for j in range(i + 1)), F.lit(0.0)), F.lit(2)) for i in range(_N)), F.lit(0.0))


def _blended_distance(estimates: str) -> Column:
    """Distance from several estimates, that of the largest group first; each next one counts by the size of its group."""
    def blend(so_far: Column, e: Column) -> Column:
        own, share = _distance(e["mean"], e["white"]) / e["scale"], e["n"] / (e["n"] + EQUAL_SIZE)
        return F.coalesce(so_far * (1 - share) + own * share, own)

    return F.aggregate(estimates, F.lit(None).cast("double"), blend)


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and whitening matrix of ``x`` for each ``grp``; a floor under each feature's spread keeps the matrix regular."""
    x = [F.col("x")[i] for i in range(_N)]
    sums = rows.groupBy("grp").agg(F.count("*").alias("n"), *(F.avg(x[i]).alias(f"m{i}") for i in range(_N)),
                                   *(F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(_N) for j in range(i + 1)))
    cov = [[F.col(f"c{i}{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0) for j in range(i + 1)] for i in range(_N)]
    return sums.select("grp", F.array(*(f"m{i}" for i in range(_N))).alias("mean"), F.array(*(w for row in _whitening(cov) for w in row)).alias("white"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``grp``, ``n``, ``mean``, ``white`` and ``scale`` for the features ``x`` of ``rows`` (``grp``, ``x``).

    Starts from the medians, then refines ``STEPS`` times. ``scale`` makes the
    median squared distance that of normally distributed features.
    """
    middle = rows.groupBy("grp").agg(*(F.percentile_approx(F.col("x")[i], 0.5, 1000).alias(f"m{i}") for i in range(_N)))
    eye = F.array(*(F.lit(1 / LEAST_SPREAD[i] if i == j else 0.0) for i in range(_N) for j in range(_N)))
    held = broadcast_if_small(middle.select("grp", F.array(*(f"m{i}" for i in range(_N))).alias("mean"), eye.alias("white")))
    for _ in range(STEPS):
        far = rows.join(held, "grp").select("grp", "x", _distance().alias("d"))
        cut = broadcast_if_small(far.groupBy("grp").agg(F.percentile_approx("d", CORE, 1000).alias("cut")))
        held = broadcast_if_small(_estimate(far.join(cut, "grp").where("d <= cut")))
    spread = rows.join(held, "grp").groupBy("grp").agg(F.count("*").alias("n"), F.percentile_approx(_distance(), 0.5, 1000).alias("median"))
    return held.join(spread, "grp").select("grp", "n", "mean", "white", F.greatest(F.col("median") / MEDIAN, F.lit(1.0)).alias("scale")).checkpoint()


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns ``doc_id``, the counts of ``text_counts``, ``base_failed`` (fewer than
    ``least_words`` words, or more than ``most_repeated`` percent of them in
    repeated runs of three), ``distance`` (squared; null if no document passes
    the plain limits) and ``kept``. Estimates rest on the documents that pass. The
    distance blends those of the document's source, its language and all documents,
    so small groups and small inputs are judged too. A
    null language or source is a group of its own. Repeated rows count each time.
    Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    group = lambda *parts: F.concat_ws(" ", *(F.coalesce(F.to_json(F.struct(p)), F.lit("null")) for p in parts))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = (text_counts(docs.select("doc_id", "text", "lang", "source")).withColumn("base_failed", failed)
            .withColumn("groups", F.array(group("lang", "source"), group("lang"), F.lit("all"))).withColumn("x", F.array(*_features())).drop("lang", "source").checkpoint())
    estimates = robust_estimates(rows.where("not base_failed").select(F.explode("groups").alias("grp"), "x"))

    ranked = rows.select("groups").distinct().select("groups", F.posexplode("groups").alias("rank", "grp")).join(estimates, "grp")
    chosen = broadcast_if_small(ranked.groupBy("groups").agg(F.array_sort(F.collect_list(F.struct((-F.col("rank")).alias("order"), "n", "mean", "white", "scale"))).alias("estimates")))
    counts = [c for c in rows.columns if c not in ("groups", "x")]
    return (rows.join(chosen, "groups", "left").select(*counts, _blended_distance("estimates").alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(True))))
