"""Token counts by merging pairs in whole arrays.

The distinct spans of a run of texts are held as one ragged array of pieces.
In every step each span merges its best-ranked pair, all spans at once, until
no pair is left; the surviving pieces are the tokens. Counts are kept for
the length of a task, so that a word is merged once however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.common import freeing, read_documents, texts_of
from roadflow.llm.pieces import Pieces, code_points, marked, read_model

NONE = np.iinfo(np.int32).max


class PairMerger:
    """Counts the tokens of texts as SentencePiece's BPE encoding gives them."""

    most_known = 2_000_000

    def __init__(self, model: bytes):
        self.pieces = p = Pieces(model)
        rank = np.unique(-p.score, return_inverse=True)[1].astype(np.int32)
        pairs = {}
        for text, i in p.ids.items():
            for cut in range(1, len(text)):
                a, b = p.ids.get(text[:cut]), p.ids.get(text[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in sorted(pairs)], np.int32)
        self.rank = np.append(rank, NONE)
        # A piece that a better or equally ranked one begins with is merged one place at a time:
        # that longer piece may take a neighbour which the next place needs.
        self.one_by_one = np.zeros(p.size + 1, bool)
        for text, i in p.ids.items():
            for cut in range(2, len(text)):
                start = p.ids.get(text[:cut])
                if start is not None and rank[start] >= rank[i]:
                    self.one_by_one[start] = True
        self.known, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, or the number after the last piece."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], self.pieces.size)

    def merge(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of every span of ``codes``."""
        ids = self.pieces.char_ids[codes]
        sizes = np.diff(offsets)
        span = np.repeat(np.arange(len(sizes)), sizes)
        # Characters outside the vocabulary become one token for each byte.
        wide = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        counts = np.bincount(span, np.where(ids < 0, wide - 1, 0), len(sizes)).astype(np.int64)
        while len(ids):
            new = np.full(len(ids), self.pieces.size, np.int32)
            same = np.flatnonzero((span[1:] == span[:-1]) & (ids[1:] >= 0) & (ids[:-1] >= 0))
            new[same] = self._pair(ids[same], ids[same + 1])
            rank = self.rank[new]
            first = np.flatnonzero(np.diff(span, prepend=-1))
            length = np.diff(first, append=len(span))
            best = np.repeat(np.minimum.reduceat(rank, first), length)
            open_spans = best < NONE
            done = ~open_spans
            if done.any():
                counts += np.bincount(span[done], minlength=len(counts))
            hit = np.flatnonzero((rank == best) & open_spans)
            if not len(hit):
                break
            # Of overlapping places every other one counts, from the left; of some pieces only the leftmost.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            nth = np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))
            leftmost = np.diff(span[hit], prepend=-1) != 0
            alone = np.repeat(self.one_by_one[new[hit[leftmost]]], np.diff(np.flatnonzero(leftmost), append=len(hit)))
            hit = hit[leftmost | (~alone & (nth % 2 == 0))]
            ids[hit] = new[hit]
            keep = open_spans
            keep[hit + 1] = False
            ids, span = ids[keep], span[keep]
        return counts

    def __call__(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of every text of a column; null and empty texts have none."""
        out = np.zeros(len(column), np.int64)
        for texts in texts_of(marked(column)):
            starts = self.pieces.spans(texts)
            if not len(starts):
                continue
            ends = np.append(starts[1:], len(texts.data))
            keys, place, which = np.unique(self.pieces.hash(texts.data, starts, ends), return_index=True, return_inverse=True)
            at = np.searchsorted(self.known, keys)
            new = np.ones(len(keys), bool)
            inside = at < len(self.known)
            new[inside] = self.known[at[inside]] != keys[inside]
            counts = np.empty(len(keys), np.int64)
            counts[~new] = self.counts[at[~new]]
            if new.any():
                counts[new] = self.merge(*code_points(texts.data, starts[place[new]], ends[place[new]]))
                if len(self.known) > self.most_known:
                    self.known, self.counts = keys, counts
                else:
                    self.known = np.insert(self.known, at[new], keys[new])
                    self.counts = np.insert(self.counts, at[new], counts[new])
            rows = texts.row_of(starts)
            out[texts.first:texts.first + len(texts)] = np.bincount(rows, counts[which], len(texts)).astype(np.int64)
        return out


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, for a BPE model with byte fallback.

    The numbers are those of the SentencePiece library without begin and end
    marks. Null and empty texts have no bytes and no tokens; every row gives
    one row, repeated ids and null ids included.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(merger(batch.column(1)))], names)

    names = [id_col, "n_bytes", "n_tokens"]
    ids = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col)
    return docs.select(id_col, text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")).mapInArrow(
        freeing(count), f"`{id_col}` {ids}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes a context of 4096 tokens."""
    counts = count_tokens(read_documents(spark, tables_dir, "doc_id", "text"), read_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
