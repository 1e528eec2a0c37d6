"""Quality rules with robust multivariate outliers, in DataFrame functions only.

Per language and source, the minimum covariance determinant is approached by
concentration steps from several starts: mean and covariance are taken again
and again over the documents nearest to the last ones. The start whose
covariance gets the smallest determinant wins and is followed further. A
document is rejected if its Mahalanobis distance from that centre is too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadflow.llm.common import WHITE_SPACE, read_documents, stage

SYMBOLS = "#*$%&|<>"
FEATURES = ("x0", "x1", "x2", "x3")
CENTRAL_SHARE = 0.75
CHI2_AT_SHARE = 5.385  # quantile 0.75 of the chi-squared distribution with 4 degrees of freedom
MOST_DISTANCE = 18.467  # quantile 0.999 of the same distribution
LEAST_SPREAD = 0.05  # standard deviation that every feature has at least; most documents have no symbols at all
DRAWN_STARTS = 6  # starts from a few drawn documents, beside the one from the medians
DRAWN_ROWS = len(FEATURES) + 1
PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol, repeated-line and repeated-word counts of every whole text; a null text has none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "*", F.filter(F.split(text, WHITE_SPACE), lambda w: w != "").alias("_words"), lines.alias("_lines"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    ).withColumn("n_words", F.size("_words").cast("long"))
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.struct(
        F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i")))
    counted = counted.select(
        "*", F.size("_lines").alias("n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("n_words") > 3, F.sort_array(windows)).otherwise(F.array()).alias("_windows"),
    ).drop("_words", "_lines")
    equal = lambda w, k: F.get("_windows", k)["h"] == w["h"]
    again = F.filter("_windows", lambda w, k: F.coalesce(equal(w, k - 1), F.lit(False)) | F.coalesce(equal(w, k + 1), F.lit(False)))
    places = F.flatten(F.transform(again, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
    return counted.withColumn("n_repeat_words", F.size(F.array_distinct(places)).cast("long")).drop("_windows")


def _factor(cov: dict[tuple[int, int], Column]) -> dict[tuple[int, int], Column]:
    """The Cholesky factor of a covariance matrix, entry by entry."""
    low: dict[tuple[int, int], Column] = {}
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = cov[i, j] - sum((low[i, k] * low[j, k] for k in range(j)), F.lit(0.0))
            low[i, j] = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD**2 / 4))) if i == j else rest / low[j, j]
    return low


def _distance() -> Column:
    """Squared Mahalanobis distance from the centre ``m0..`` with the factor ``l00..``."""
    solved: list[Column] = []
    for i, x in enumerate(FEATURES):
        rest = F.col(x) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Means ``m0..`` and covariances ``c00..`` of every group, rounded so that the order of rows doesn't matter."""
    return rows.groupBy(*keys).agg(
        *[F.round(F.avg(x), 9).alias(f"m{i}") for i, x in enumerate(FEATURES)],
        *[F.round(F.covar_pop(FEATURES[i], FEATURES[j]), 9).alias(f"c{i}{j}") for i, j in PAIRS])


def _centres(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Means, factor ``l00..`` and determinant of the covariance, to which the least spread is added."""
    factor = _factor({(i, j): F.col(f"c{i}{j}") + (LEAST_SPREAD**2 if i == j else 0.0) for i, j in PAIRS})
    centres = moments.select(*keys, *[f"m{i}" for i in range(len(FEATURES))], *[factor[p].alias(f"l{p[0]}{p[1]}") for p in PAIRS])
    root = F.lit(1.0)
    for i in range(len(FEATURES)):
        root = root * F.col(f"l{i}{i}")
    return centres.withColumn("determinant", root * root)


def _starts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Moments by group and ``start``: 0 from medians and quartiles, the others from documents drawn by a hash of their id.

    Values are rounded before their quartiles are taken, so a group has few distinct ones, however large it is.
    """
    drawn = [F.min(F.struct(F.xxhash64("id", F.lit(k)).alias("h"), *FEATURES)) for k in range(DRAWN_STARTS * DRAWN_ROWS)]
    found = stage(rows.groupBy(*keys).agg(
        F.array(*drawn).alias("drawn"), *[F.percentile(F.round(x, 3), [0.25, 0.5, 0.75]).alias(f"q{i}") for i, x in enumerate(FEATURES)]), "starts")
    medians = found.select(*keys, F.lit(0).alias("start"), *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(len(FEATURES))], *[
        (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in PAIRS])
    points = found.select(*keys, F.posexplode("drawn").alias("at", "x")).select(*keys, F.expr(f"1 + at div {DRAWN_ROWS}").cast("int").alias("start"), "x.*")
    return medians.unionByName(_moments(points, [*keys, "start"]))


def _placed(rows: DataFrame, centres: DataFrame, keys: list[str]) -> DataFrame:
    """Add each row's ``distance`` from its group's centre, its ``bin`` and the group's ``limit``.

    Distances are counted on a logarithmic scale; the central documents are
    those up to the bin that fills the central share.
    """
    same = lambda a, b: [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys]
    placed = rows.alias("r").join(stage(centres, "centres").alias("c"), same("r", "c")).select("r.*", _distance().alias("distance"))
    placed = placed.withColumn("bin", F.floor(F.log2(F.col("distance") + 1e-6) * 64))
    bins = placed.groupBy(*keys, "bin").agg(F.count("*").alias("k"))
    whole = Window.partitionBy(*keys)
    limits = (
        bins.withColumn("sum", F.sum("k").over(whole.orderBy("bin"))).withColumn("all", F.sum("k").over(whole))
        .where(F.col("sum") >= F.col("all") * CENTRAL_SHARE).groupBy(*keys).agg(F.min("bin").alias("limit"))
    )
    return placed.alias("r").join(stage(limits, "limits").alias("c"), same("r", "c")).select("r.*", "limit")


def central_distances(rows: DataFrame, keys: list[str], first_steps: int = 2, steps: int = 4) -> DataFrame:
    """Add ``distance``, the squared robust distance of each row within its group; ``rows`` should be stored.

    All starts take ``first_steps`` steps, the best one of each group ``steps``
    more. Distances are scaled so that the central share of a group lies where
    it would for normal data. Only one row per group, start and step is joined back.
    """
    by_start = [*keys, "start"]
    repeated = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(DRAWN_STARTS))))
    centres = _centres(_starts(rows, keys), by_start)
    for _ in range(first_steps):
        centres = _centres(_moments(_placed(repeated, centres, by_start).where("bin <= limit"), by_start), by_start)
    values = [c for c in centres.columns if c not in (*by_start, "determinant")]
    centres = centres.groupBy(*keys).agg(F.min(F.struct("determinant", "start", *values)).alias("best")).select(*keys, "best.*").drop("start")
    for _ in range(steps):
        centres = _centres(_moments(_placed(rows, centres, keys).where("bin <= limit"), keys), keys)
    scale = CHI2_AT_SHARE / F.pow(F.lit(2.0), (F.col("limit") + 1) / 64)
    return _placed(rows, centres, keys).withColumn("distance", F.col("distance") * F.least(scale, F.lit(1.0))).drop("bin", "limit")


def judge(docs: DataFrame, most_distance: float = MOST_DISTANCE, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The text statistics of every row, and whether it passes.

    Base rules fail a text of under 50 words and one of whose words over half
    stand in repeated three-word windows. The others are compared with their
    language and source (null is a value of its own): logarithm of the word
    length, root of the share of symbols, shares of repeated lines and words.
    A group whose documents are all alike rejects none of them. Every row gives
    one row; an empty table gives none.
    """
    stats = stage(
        text_statistics(docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text")))
        .drop("text").withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("x0", F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1)) + 1e-3))
        .withColumn("x1", F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))))
        .withColumn("x2", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))
        .withColumn("x3", F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))),
        "text-statistics")
    judged = central_distances(stats.where("not base_failed"), ["lang", "source"]).withColumn("kept", F.col("distance") <= most_distance)
    failed = stats.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(failed).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    return judge(read_documents(spark, tables_dir, "doc_id", "text", "lang", "source"))
