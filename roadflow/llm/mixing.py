"""Mixing sources to target weights by fitting each source's word budget.

Documents are counted by exact length. Whole passes over a source and an even
share of every length cover most of its budget; a bounded knapsack over the
remaining documents fills the rest to the word where lengths allow. Which
documents of a length are taken follows a seeded hash of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.common import read_documents, stage, word_count

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
SLOTS = 256  # parts into which the documents of one source and length are hashed


def word_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Split ``share`` of all words over the sources by weight.

    No target passes ``most`` times its source's words; what is cut off goes to
    the other sources by weight, until no target is above its bound.
    """
    left, open_sources, targets = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if unit * weights[s] > most * sizes[s]}
        for s in above or open_sources:
            targets[s] = most * sizes[s] if s in above else unit * weights[s]
        left -= sum(targets[s] for s in above)
        open_sources = open_sources - above if above else set()
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, exact_below: int = 4096) -> np.ndarray:
    """How many documents of each size to take so that their words come as near to ``budget`` as possible from below.

    ``sizes`` are distinct and positive. An even share of every size is taken
    first and then, longest first, whole documents down to about
    ``exact_below`` words; bounded subset sums over what is left close the gap.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    # Products of a count and the budget can pass 64 bits.
    take = np.array([int(n) * int(budget) // total for n in counts], np.int64)
    gap = int(budget - (take * sizes).sum())
    for i in np.argsort(-sizes):
        more = min(counts[i] - take[i], max(0, gap - exact_below) // sizes[i])
        take[i] += more
        gap -= int(more * sizes[i])
    # by[s]: the item by which sum s was first reached; its predecessor was reached by earlier items only
    by, items = np.full(gap + 1, -1), [(0, 0)]
    by[0] = 0
    for i in np.argsort(-sizes):
        left, part = min(counts[i] - take[i], gap // sizes[i]), 1
        while left > 0 and by[gap] < 0:
            n = int(min(part, left))
            step = n * int(sizes[i])
            reached = np.flatnonzero(by[:gap + 1 - step] >= 0) + step
            by[reached[by[reached] < 0]] = len(items)
            items.append((i, n))
            left, part = left - n, 2 * part
    at = int(np.flatnonzero(by >= 0)[-1])
    while at:
        i, n = items[by[at]]
        take[i] += n
        at -= n * int(sizes[i])
    return take


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document, so that sources reach their targets.

    Sources in code-point order, null last, get the ``weights`` in turn.
    Returns id, ``size`` (words; a null text has none), ``source_size``,
    ``target`` and ``copies``. A document without words gets the whole passes
    of its source. Rows without an id are left out, rows that repeat an id are
    mixed one by one, and an empty table gives no rows. Only one row per source
    passes through the driver.
    """
    sized = stage(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
        .withColumn("key", F.xxhash64(F.lit(seed), "id")).withColumn("slot", F.pmod("key", F.lit(SLOTS)).cast("int")),
        "sizes",
    )
    slots = sized.groupBy("source", "size", "slot").agg(F.count("*").alias("n"))
    sizes = {r.source: r.words for r in slots.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = word_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)}, share, most)

    def plan(key, lengths: pd.DataFrame) -> pd.DataFrame:
        source = None if pd.isna(key[0]) else key[0]
        target, words = targets[source], sizes[source]
        passes = int(target // words) if words else 0
        out = lengths.assign(source_size=words, target=float(target), passes=passes, extra=0)
        some = (out["size"] > 0).to_numpy()
        if some.any():
            out.loc[some, "extra"] = fit_budget(
                out["size"].to_numpy()[some], out["n"].to_numpy()[some], round(target - passes * words))
        return out.drop(columns="n")

    lengths = slots.groupBy("source", "size").agg(F.sum("n").alias("n"))
    plans = lengths.groupBy("source").applyInPandas(
        plan, "source string, size long, source_size long, target double, passes int, extra long")
    # A length's documents are taken slot by slot, so only the slot in which the number is reached needs ranks.
    same_length = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("before", F.coalesce(F.sum("n").over(same_length), F.lit(0)))
    on = lambda a, b, *names: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in names]
    quotas = stage(
        slots.alias("s").join(plans.alias("p"), on("s", "p", "source", "size"))
        .select("s.source", "s.size", "s.slot", "s.n", "source_size", "target", "passes",
                F.greatest(F.lit(0), F.least("n", F.col("extra") - F.col("before"))).alias("quota")),
        "quotas",
    )
    found = sized.alias("d").join(quotas.alias("q"), on("d", "q", "source", "size", "slot")).select(
        "d.id", "d.key", "d.source", "d.size", "d.slot", "n", "source_size", "target", "passes", "quota")
    cut = (F.col("quota") > 0) & (F.col("quota") < F.col("n"))
    in_slot = Window.partitionBy("source", "size", "slot").orderBy("key", "id")
    ranked = found.where(cut).withColumn("extra", (F.row_number().over(in_slot) <= F.col("quota")).cast("int"))
    whole = found.where(~cut).withColumn("extra", (F.col("quota") > 0).cast("int"))
    return ranked.unionByName(whole).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("passes") + F.col("extra")).alias("copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of 150% of all words takes from every document."""
    mix = mix_sources(read_documents(spark, tables_dir, "doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
