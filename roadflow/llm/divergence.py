"""How the sources of each language differ in their words.

Every partition folds its documents into stripes: for each term its number of
documents and its occurrences by source. Stripes leave the partition when they
grow too many, are merged by term, and then give all divergences directly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.common import read_documents, stage

# Terms are of ASCII letters, in lower case, and all characters beyond ASCII; any other byte becomes a space.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
MOST_ENTRIES = 300_000  # terms by source that a partition holds before it hands them on
SCALE_STEPS, SCALE_STEP = 3, 1000  # shares are whole numbers of a billion


def terms_of(text: bytes, most_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """All terms of a text; long texts are read in pieces that end between terms."""
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        cut = text.find(b" ", start + most_bytes)
        stop = cut if cut >= 0 else len(text)
        yield text[start:stop].split()
        start = stop


def _stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes (``lang``, ``term``, and a list of ``source``, ``docs``, ``count``) of rows of language, source and text."""

    def flushed() -> pa.RecordBatch:
        held = [counts for _, counts in groups.values()]
        group = np.repeat(np.arange(len(held)), [*map(len, held)])
        terms = pa.array([*chain.from_iterable(held)], pa.binary())
        docs = [*chain.from_iterable(map(docs.__getitem__, counts) for docs, counts in groups.values())]
        counts = [*chain.from_iterable(counts.values() for counts in held)]
        langs, sources = (pa.array(names, pa.string()) for names in zip(*groups))
        # Entries of the same language and term come to stand side by side.
        encoded = terms.dictionary_encode()
        key = langs.dictionary_encode().indices.to_numpy()[group].astype(np.int64) * len(encoded.dictionary) + encoded.indices.to_numpy()
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        fields = [sources.take(pa.array(group[order])), pa.array(np.array(docs)[order]), pa.array(np.array(counts)[order])]
        stripe = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.StructArray.from_arrays(fields, ["source", "docs", "count"]))
        heads = order[first]
        return pa.RecordBatch.from_arrays([langs.take(pa.array(group[heads])), terms.take(pa.array(heads)).cast(pa.string()), stripe], ["lang", "term", "stripe"])

    # Documents and occurrences of each term, held by group until they leave as stripes.
    groups, held = defaultdict(lambda: (Counter(), Counter())), 0
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            docs, counts = groups[lang, source]
            held, seen = held - len(docs), set()
            for terms in terms_of(text.as_py()):
                counts.update(terms)
                seen.update(terms)
            docs.update(seen)
            held += len(docs)
            if held > MOST_ENTRIES:
                yield flushed()
                groups.clear()
                held = 0
    if held:
        yield flushed()


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 1) / total), by long division, so that no product passes 64 bits."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * SCALE_STEP, total)
        whole = whole * SCALE_STEP + digits
    return whole + 1


def _divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the divergences from merged stripes, which hold one count for each source of their language."""

    def parts(lang: pa.Scalar, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        same = [pa.repeat(pa.scalar(text, pa.string()), len(items)) for text in (lang.as_py(), source, part)]
        return pa.RecordBatch.from_arrays([*same, items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])

    for batch in batches:
        lang, term = batch.column(0), batch.column(1)
        for name in lang.unique():
            rows = np.flatnonzero(pc.equal(lang, name).to_numpy(zero_copy_only=False))
            sources, totals, words = (batch.column(i)[rows[0]].as_py() for i in (3, 4, 5))
            totals, stripes = np.array(totals, np.int64), batch.column(2).take(pa.array(rows))
            counts = np.zeros((len(rows), len(sources)), np.int64)
            source, count = stripes.flatten().flatten()
            counts[np.repeat(np.arange(len(rows)), pc.list_value_length(stripes)), pc.index_in(source, pa.array(sources, pa.string()))] = count
            p = shares(counts, totals + words)
            q = shares(counts.sum(axis=1), totals.sum() + words)
            for i, own in enumerate(sources):
                # A share is at most 10**9 + 1 and the shares of a group add up to little more, so sums stay within 64 bits.
                between = ((p[:, i:i + 1] - p) ** 2 // p).sum(axis=0)
                others = [j for j in range(len(sources)) if j != i]
                yield parts(name, own, "pair", pa.array([sources[j] for j in others], pa.string()), between[others])
                more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
                yield parts(name, own, "term", term.take(pa.array(rows[more])), (p[more, i] - q[more]) ** 2 // q[more])


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """For each ``lang`` and ``source``, how far its words are from those of other sources, and which are typical of it.

    A language keeps the terms that at least ``least_docs`` of its documents
    hold. A group's share p of a term is 1 + floor(10**9 * (count + 1) / (N + V)),
    with N its kept occurrences and V the number of kept terms; against another
    share q it diverges by floor((p - q)**2 / q). ``part`` is ``pair`` for the
    sum over all terms against another source (``item``), and ``term`` for each
    term that the source uses more than its language does; of these the first
    ``most_terms`` stay. ``rank`` orders each part by ``value``, then ``item``.

    Null text, language and source count as empty. Repeated rows count each
    time, other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        _stripes, "lang string, term string, stripe array<struct<source: string, docs: long, count: long>>")
    # Both sums keep the rows where the first shuffle by term has put them.
    entries = stripes.repartition("lang", "term").select("lang", "term", F.inline("stripe"))
    entries = entries.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    merged = entries.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("stripe"))
    kept = stage(merged.where(F.col("docs") >= least_docs).select("lang", "term", "stripe"), "stripes")

    totals = kept.select("lang", F.inline("stripe")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    groups = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("groups"))
    groups = groups.join(kept.groupBy("lang").agg(F.count("*").alias("words")), "lang", "left")
    groups = stage(groups.select("lang", F.col("groups.source").alias("sources"), F.col("groups.total").alias("totals"), F.coalesce("words", F.lit(0)).alias("words")), "groups")

    found = kept.join(groups, "lang").select("lang", "term", "stripe", "sources", "totals", "words").mapInArrow(
        _divergences, "lang string, source string, part string, item string, value long")
    # Sources of a language that keeps no term don't diverge.
    pairs = groups.select("lang", F.explode("sources").alias("source"), "sources").select("lang", "source", F.lit("pair").alias("part"), F.explode("sources").alias("item"), F.lit(0).cast("long").alias("value"))
    values = stage(found.union(pairs.where("source != item")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")), "divergences")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = values.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= most_terms)
    return values.where("part = 'pair'").withColumn("rank", rank).union(terms)


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergences between the sources of all documents, by language."""
    return source_divergence(read_documents(spark, tables_dir, "lang", "source", "text"))
