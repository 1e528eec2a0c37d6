"""Documents linked by the Jaccard similarity of their word n-grams, exactly.

The global order of n-grams is cut into vertical fragments. Two similar
documents must share one of the first n-grams of both; with the rare n-grams of
the first fragment in front, most documents need no other fragment. A pair's
overlap is counted fragment by fragment and summed: if the first fragment
leaves too few n-grams to come, the pair is dropped before the rest is read.

Documents with equal n-gram sets are joined once. Large groups of near copies
are not compared pair by pair: every document is first compared with a hub for
each of its n-grams, and after that only documents of different components are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.common import NOT_SPACE, SpanHash, Texts, freeing, mixed, read_documents, stage, texts_of, word_spans
from roadflow.llm.components import connected

FIRST_FRAGMENT = 0.25  # share of the hash range; above the share of n-grams in which similar sets may differ
HUB_ROUNDS = 2  # comparisons with hubs before all that is left is compared; more rounds leave less
COMMON = 50  # n-grams of more documents come last in the order, whatever their fragment


def gram_sets(texts: Texts, words: int, span_hash: SpanHash) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of all texts, by row and hash, and the offsets of the rows.

    A text with fewer than ``words`` words has one n-gram, its whole sequence.
    """
    starts, ends = word_spans(texts, NOT_SPACE)
    hashes, rows = span_hash(texts.data, starts, ends), texts.row_of(starts)
    first = np.searchsorted(rows, np.arange(len(texts) + 1))
    count = np.diff(first)
    heads = np.flatnonzero(np.arange(len(rows)) + np.minimum(words, count[rows]) <= first[rows + 1])
    length = np.minimum(words, count[rows[heads]])
    with np.errstate(over="ignore"):
        grams = length.astype(np.uint64)
        for i in range(words):
            more = i < length
            grams[more] = mixed(grams[more] * np.uint64(0xA0761D6478BD642F) + hashes[heads[more] + i])
    rows = rows[heads]
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def gram_table(docs: DataFrame, words: int, low: float, high: float) -> DataFrame:
    """``id``, ``n`` (set size), ``mark`` (equal for equal sets) and ``grams``, the n-grams of one fragment.

    A fragment is a range of hashes, from the share ``low`` to the share ``high``.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_hash = SpanHash(fold=True)
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                grams, offsets = gram_sets(texts, words, span_hash)
                with np.errstate(over="ignore"):
                    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(grams + np.uint64(1)))))
                    mark = (sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)
                share = grams / 2.0**64
                inside = (share >= low) & ((share < high) | (high >= 1))
                ends = np.concatenate(([0], np.cumsum(inside)))[offsets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(np.diff(offsets)), pa.array(mark),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[inside].view(np.int64)))],
                    ["id", "n", "mark", "grams"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(freeing(build), f"id {kind}, n long, mark long, grams array<long>")


def shared_grams(docs: DataFrame, words: int, low: float, high: float, fragment: int) -> DataFrame:
    """For each id the n-grams of a fragment that other documents have too, as structs in the global order."""
    rows = gram_table(docs, words, low, high).select("id", F.explode("grams").alias("gram"))
    # Stored first, so that both sides of the join are shuffled and a very common n-gram can be split.
    often = stage(rows.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1"), "shared-grams")
    place = F.struct((F.col("df") > COMMON).alias("common"), F.lit(fragment).alias("fragment"), "df", "gram")
    return rows.join(often, "gram").groupBy("id").agg(F.array_sort(F.collect_list(place)).alias("shared"))


def needed(a: Column, b: Column, percent: int) -> Column:
    """The least overlap with which sets of the given sizes are similar: 100 o >= percent (a + b - o)."""
    return F.ceil((a + b) * percent / (100 + percent) - F.lit(1e-9))


class Verifier:
    """Finds the pairs whose sets are similar, fragment by fragment."""

    def __init__(self, docs: DataFrame, first: DataFrame, words: int, percent: int):
        """``first``: id, n, ``inside`` (n-grams in the first fragment) and ``grams``, those of them that others share."""
        self.docs, self.first, self.words, self.percent = docs, first, words, percent

    def _overlap(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        side = lambda x: sets.select(*[F.col(c).alias(x if c == "id" else f"{c}_{x}") for c in sets.columns])
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        return both.withColumn("overlap", F.size(F.array_intersect("grams_a", "grams_b"))).drop("grams_a", "grams_b")

    def links(self, pairs: DataFrame) -> DataFrame:
        enough = needed(F.col("n_a"), F.col("n_b"), self.percent)
        to_come = F.least(F.col("n_a") - F.col("inside_a"), F.col("n_b") - F.col("inside_b"))
        close = stage(self._overlap(pairs, self.first).where(F.col("overlap") + to_come >= enough).select("a", "b", "overlap"), "close-pairs")
        ids = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        rest = gram_table(self.docs.join(ids, "id", "left_semi"), self.words, FIRST_FRAGMENT, 1.0).select("id", "n", "grams")
        both = self._overlap(close.withColumnRenamed("overlap", "before"), rest)
        return both.where(F.col("before") + F.col("overlap") >= enough).select("a", "b")


def similar_components(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The component of every document under links of at least ``percent`` Jaccard similarity.

    Returns id, ``n_shingles`` (distinct n-grams of the small-letter words) and
    ``component_id``, the smallest id reachable by links. A null or wordless
    text has no n-grams and no links; documents with equal texts are linked.
    Rows without an id are left out; ids are taken to be unique, and rows that
    repeat one with the same text come out once each with the same component.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = stage(gram_table(docs, words, 0.0, FIRST_FRAGMENT).select("id", "n", "mark", F.size("grams").alias("inside")), "gram-sets")
    same = stage(sets.where("n > 0").groupBy("n", "mark").agg(F.min("id").alias("first")), "equal-sets")
    one = sets.join(same.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    prefix = (F.col("n") - F.ceil(F.col("n") * percent / 100 - F.lit(1e-9)) + 1).alias("prefix")
    rare = F.col("inside") - F.size(F.filter("shared", lambda g: g["common"]))
    first = stage(
        one.select("id", "n", "inside", prefix).join(shared_grams(docs, words, 0.0, FIRST_FRAGMENT, 1), "id", "left")
        .withColumn("shared", F.coalesce("shared", F.array())).withColumn("rare", rare).withColumn("full", F.col("rare") >= F.col("prefix")),
        "first-fragment")
    # Documents with too few rare n-grams in the first fragment look for more in the rest.
    short = docs.join(first.where("not full").select("id"), "id", "left_semi")
    more = shared_grams(short, words, FIRST_FRAGMENT, 1.0, 2).withColumnRenamed("shared", "more")
    more = first.join(more, "id", "left").withColumn("more", F.coalesce("more", F.array()))
    # N-grams that no other document has need no posting, but take their place before the shared ones of their fragment.
    own = F.col("inside") - F.size("shared")
    own_more = F.col("n") - F.col("inside") - F.size("more")
    take = F.when(F.col("full"), F.col("prefix") - own).otherwise(
        F.col("rare") - own + F.greatest(F.lit(0), F.col("prefix") - F.col("rare") - own_more)).cast("int")
    ordered = more.select("id", "n", take.alias("take"), F.array_sort(F.concat("shared", "more")).alias("shared")).where("take > 0")
    postings = stage(ordered.select("id", "n", "take", F.explode(F.slice("shared", 1, F.col("take"))).alias("p")).select("id", "n", "take", "p.gram"), "postings")

    verifier = Verifier(docs, first.select("id", "n", "inside", F.col("shared.gram").alias("grams")), words, percent)
    # All but the prefix of one of the sets may be shared; the rest of the overlap has to come from shared postings.
    rest = lambda n: F.ceil(F.col(n) * percent / 100 - F.lit(1e-9)) - 1
    in_prefix = F.greatest(F.lit(1), needed(F.col("n"), F.col("m"), percent) - F.greatest(rest("n"), rest("m")))
    alike = (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent) & (F.least("take", "other_take") >= in_prefix)
    pair = [F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")]
    placed, tried, links = postings.withColumn("root", F.col("id")), None, None
    for salt in range(HUB_ROUNDS + 1):
        other = [F.col("id").alias("other"), F.col("n").alias("m"), F.col("take").alias("other_take"), F.col("root").alias("other_root")]
        if salt < HUB_ROUNDS:
            # The first hubs are the documents with the most shared n-grams: the middle of their group.
            key = F.struct((-F.col("take") if salt == 0 else F.xxhash64("gram", "id", F.lit(salt))).alias("k"), F.xxhash64("id").alias("h"))
            hub = F.min(F.struct(key.alias("key"), *other)).alias("hub")
            near = placed.join(placed.groupBy("gram").agg(hub).select("gram", "hub.*"), "gram")
        else:
            # Of each n-gram's documents, those outside its largest component meet all that are not in their own.
            largest = (
                placed.groupBy("gram", "root").agg(F.count("*").alias("k")).groupBy("gram")
                .agg(F.max(F.struct("k", "root")).alias("top"), F.count("*").alias("roots")).where("roots > 1")
            )
            outside = placed.join(largest.select("gram", F.col("top.root").alias("main")), "gram").where("root <> main")
            near = outside.join(placed.select("gram", *other), "gram")
        pairs = near.where((F.col("root") != F.col("other_root")) & alike).select(*pair, in_prefix.alias("least"), "gram")
        if salt < HUB_ROUNDS:
            pairs = pairs.select("a", "b").distinct()
        else:
            pairs = pairs.distinct().groupBy("a", "b").agg(F.count("*").alias("k"), F.max("least").alias("least")).where("k >= least").select("a", "b")
        pairs = stage(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, "pairs")
        tried = tried.union(pairs) if tried else pairs
        found = stage(verifier.links(pairs), "links")
        links = links.union(found) if links else found
        roots = connected(links)
        if salt < HUB_ROUNDS:
            placed = stage(postings.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "placed-postings")

    classes = stage(same.join(roots.select(F.col("id").alias("first"), "root"), "first", "left")
                    .select("n", "mark", F.coalesce("root", "first").alias("component")), "classes")
    return sets.select("id", "n", "mark").join(classes, ["n", "mark"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near copies it belongs to."""
    return similar_components(read_documents(spark, tables_dir, "doc_id", "text"))
