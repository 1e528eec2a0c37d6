"""Distinct sampled SentencePiece segmentations, drawn without replacement.

All segmentations of a text are the paths of a lattice. Each path's log
probability is perturbed with Gumbel noise, and the k best perturbed paths are
a sample of size k without replacement. A best-first search finds them without
listing paths: a set of paths is known by the maximum of its perturbed values,
the best path of the set is drawn from the lattice, and the rest of the set
falls into one subset for each place where a path can leave that best path.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.common import Texts, freeing, mixed, read_documents, texts_of
from roadflow.llm.pieces import MARK, Pieces, code_points, marked, read_model


def uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on nothing but their keys."""
    with np.errstate(over="ignore"):
        x = np.uint64(0x1234567)
        for key in keys:
            x = mixed(np.asarray(x + np.asarray(key).astype(np.uint64) * np.uint64(0xD1342543DE82EF95) + np.uint64(1)))
        return ((mixed(x) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def gumbel_below(bound: np.ndarray, location: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel values at ``location``, given that they lie below ``bound``."""
    with np.errstate(divide="ignore"):
        return -np.logaddexp(-bound, np.log(-np.log(u)) - location)


class Lattices:
    """The lattices of all spans met so far, one after the other.

    Edge e leads from position ``start[e]`` of the characters to ``to[e]``. The
    edges of position i are ``first[i]`` up to ``first[i + 1]``, and ``upto[e]``
    is the probability of taking one of them up to and including e.
    """

    most_spans = 80_000

    def __init__(self, sampler: Sampler):
        self.sampler = sampler
        self.clear()

    def clear(self) -> None:
        self.known, self.bases = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start = self.to = self.end = self.piece = np.zeros(0, np.int32)
        self.log_p = self.upto = np.zeros(0, np.float32)
        self.first = np.zeros(1, np.int32)

    def bases_of(self, texts: Texts, starts: np.ndarray) -> np.ndarray:
        """The position at which each span of ``texts`` begins, after adding the new ones."""
        ends = np.append(starts[1:], len(texts.data))
        keys, place, which, often = np.unique(
            self.sampler.pieces.hash(texts.data, starts, ends), return_index=True, return_inverse=True, return_counts=True)
        if len(self.known) > self.most_spans:
            self.clear()
        new = np.flatnonzero(np.isin(keys, self.known, assume_unique=True, invert=True))
        if len(new):
            by_use = np.argsort(-often[new], kind="stable")  # frequent spans side by side stay in the processor's cache
            codes, offsets = code_points(texts.data, starts[place[new[by_use]]], ends[place[new[by_use]]])
            bases = np.empty(len(new), np.int64)
            bases[by_use] = offsets[:-1] + len(self.end)
            self._add(codes, offsets)
            at = np.searchsorted(self.known, keys[new])
            self.known, self.bases = np.insert(self.known, at, keys[new]), np.insert(self.bases, at, bases)
        return self.bases[np.searchsorted(self.known, keys)][which]

    def _add(self, codes: np.ndarray, offsets: np.ndarray) -> None:
        n, sampler = len(codes), self.sampler
        end = np.repeat(offsets[1:], np.diff(offsets))
        unknown = np.flatnonzero(sampler.pieces.char_ids[codes] < 0)
        codes_out = codes[unknown].astype(np.int64)
        in_bytes = np.where(codes_out < 128, sampler.pieces.byte_ids[codes_out & 127], -codes_out - 1)
        start, piece, length = [unknown], [in_bytes], [np.ones(len(unknown), np.int64)]
        at, node, size = np.arange(n), None, 0
        while len(at):
            node = sampler.step(node, codes[at + size]) if size else sampler.after_first[codes]
            at, node, size = at[node >= 0], node[node >= 0], size + 1
            found = sampler.piece_at[node]
            start.append(at[found >= 0])
            piece.append(found[found >= 0])
            length.append(np.full(len(start[-1]), size))
            more = at + size < end[at]
            at, node = at[more], node[more]
        start, piece, length = np.concatenate(start), np.concatenate(piece), np.concatenate(length)
        # By distance from the span's end: the weight of all paths from a position sums up its edges and what follows them.
        left = end[start] - start
        order = np.lexsort((start, left))
        start, piece, to, left = start[order], piece[order], (start + length)[order], left[order]
        weight = np.where(piece >= 0, sampler.log_p[np.maximum(piece, 0)], sampler.log_p[-1])
        total = np.zeros(n + 1)
        open_end = to < end[start]
        for a, b in itertools.pairwise([*np.flatnonzero(np.diff(left, prepend=0)), len(left)]):
            weight[a:b] += np.where(open_end[a:b], total[to[a:b]], 0.0)
            first = np.flatnonzero(np.diff(start[a:b], prepend=-1))
            total[start[a:b][first]] = np.logaddexp.reduceat(weight[a:b], first)
        order = np.argsort(start, kind="stable")
        start, log_p = start[order], np.minimum(weight[order] - total[start[order]], 0.0)
        first = np.searchsorted(start, np.arange(n + 1))
        sums = np.concatenate(([0.0], np.cumsum(np.exp(log_p))))
        base, edges = len(self.end), len(self.start)
        for name, new in (("start", start + base), ("to", to[order] + base), ("end", end + base), ("piece", piece[order]), ("log_p", log_p),
                          ("upto", sums[1:] - sums[first[start]]), ("first", first[1:] + edges)):
            old = getattr(self, name)
            setattr(self, name, np.concatenate((old, new.astype(old.dtype))))

    def draw(self, at: np.ndarray, u: np.ndarray) -> np.ndarray:
        """An edge from each position."""
        edge, last = self.first[at], self.first[at + 1] - 1
        on = np.flatnonzero((self.upto[edge] < u) & (edge < last))
        while len(on):
            edge[on] += 1
            on = on[(self.upto[edge[on]] < u[on]) & (edge[on] < last[on])]
        return edge


class Decoder:
    """The bytes that each piece stands for."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.raw = [sp.id_to_piece(i).replace(MARK, " ").encode() for i in range(sp.get_piece_size())]
        for b in range(256):
            self.raw[sp.piece_to_id(f"<0x{b:02X}>")] = bytes([b])

    def text(self, ids: list[int]) -> str:
        """The text that piece ids stand for, without the space that stands before every text."""
        return b"".join([self.raw[i] for i in ids])[1:].decode("utf-8", "replace")


class Sampler:
    """Samples segmentations of whole texts; pieces are as likely as Zipf's law makes their rank."""

    def __init__(self, model: bytes):
        self.pieces = p = Pieces(model)
        order = sorted(p.ids.values(), key=lambda i: (-p.score[i], i))
        self.log_p = np.full(p.size + 1, -np.log(2.0 * p.size))
        self.log_p[order] = -np.log(np.arange(len(order)) + 2.0)
        children, at = {}, [-1]
        for text, i in p.ids.items():
            node = 0
            for c in text:
                key = node << 21 | ord(c)
                if key not in children:
                    children[key] = len(at)
                    at.append(-1)
                node = children[key]
            at[node] = i
        self.keys = np.array(sorted(children), np.int64)
        self.nodes = np.array([children[k] for k in sorted(children)], np.int64)
        self.piece_at = np.array(at)
        self.after_first = np.full(0x110000, -1, np.int64)  # tree node reached by a first character
        top = np.searchsorted(self.keys, 1 << 21)
        self.after_first[self.keys[:top]] = self.nodes[:top]
        self.lattices = Lattices(self)

    def with_bytes(self, pieces: np.ndarray) -> np.ndarray:
        """Piece ids, with the characters that take several byte pieces written out."""
        if not len(pieces) or pieces.min() >= 0:
            return pieces.astype(np.int32)
        parts = [[p] if p >= 0 else self.pieces.byte_ids[list(chr(-p - 1).encode())] for p in pieces.tolist()]
        return np.concatenate(parts).astype(np.int32)

    def step(self, node: np.ndarray, codes: np.ndarray) -> np.ndarray:
        keys = node << 21 | codes
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.nodes[at], -1)

    def sample(self, texts: Texts, keys: np.ndarray, k: int) -> list[Segmentation]:
        """Up to ``k`` distinct segmentations of each text, best perturbed value first; ``keys`` seed the texts."""
        starts = self.pieces.spans(texts)
        if not len(starts):
            return []
        return Search(self.lattices, self.lattices.bases_of(texts, starts), texts.row_of(starts), keys, k).run()


def log_inclusion(above: float) -> float:
    """Log of the chance that Gumbel noise lifts a path over a bound that lies ``-above`` higher."""
    return above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 700.0)))))


UNLIKELY = -45.0


class Segmentation(NamedTuple):
    row: int
    sample: int
    pieces: np.ndarray  # piece ids; a character c that takes several byte pieces is -c - 1
    log_prob: float
    log_inclusion: float


class Search:
    """The best-first search of some texts, all texts in step.

    ``base`` has the lattice position at which each span begins, ``row`` the
    text of each span. A found path keeps, for each of its edges, the maximum
    of the subset of paths that leave it there.
    """

    def __init__(self, lattices: Lattices, base: np.ndarray, row: np.ndarray, keys: np.ndarray, k: int):
        self.lat, self.base, self.row, self.keys, self.k = lattices, base, row, keys, k
        self.spans_of = np.searchsorted(row, np.arange(len(keys) + 1))
        self.nth_span = np.arange(len(row)) - self.spans_of[row]
        self.paths: list[tuple] = []
        self.left: dict[tuple, np.ndarray] = {}  # edges not taken yet where a path has been left before

    def walk(self, at: np.ndarray, span: np.ndarray, nth: int) -> tuple[np.ndarray, np.ndarray]:
        """Draw the edges from each position to the end of its span."""
        lat, edges, spans, step = self.lat, [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        while len(at):
            edge = lat.draw(at, uniform(self.keys[self.row[span]], self.nth_span[span], step * self.k + nth))
            edges.append(edge)
            spans.append(span)
            more = lat.to[edge] < lat.end[at]
            at, span, step = lat.to[edge[more]], span[more], step + 1
        return np.concatenate(edges), np.concatenate(spans)

    def add_path(self, heads: dict[int, tuple], edges: np.ndarray, spans: np.ndarray, top: np.ndarray, nth: int) -> np.ndarray:
        """Keep one more path of each text, ``heads`` before the drawn edges; its log probabilities are returned."""
        lat = self.lat
        edges = np.concatenate([h[0] for h in heads.values()] + [edges])
        spans = np.concatenate([h[1] for h in heads.values()] + [spans])
        order = np.argsort(spans, kind="stable")
        edges, spans = edges[order], spans[order]
        rows = self.row[spans]
        offsets = np.searchsorted(rows, np.arange(len(self.keys) + 1))
        log_p = lat.log_p[edges]
        sums = np.concatenate(([0.0], np.cumsum(log_p)))
        before = sums[:-1] - sums[offsets[rows]]
        nth_edge = np.arange(len(edges)) - offsets[rows]
        position = lat.start[edges]
        own = np.zeros(len(self.keys), np.int64)
        own[list(heads)] = [len(h[0]) for h in heads.values()]
        choice = (lat.first[position + 1] - lat.first[position] > 1) & (nth_edge >= own[rows])
        best = np.full(len(edges), -np.inf)

        def perturb(some: np.ndarray) -> None:
            if len(some):
                with np.errstate(divide="ignore"):
                    location = before[some] + np.log(-np.expm1(log_p[some]))
                best[some] = gumbel_below(top[rows[some]], location, uniform(self.keys[rows[some]], nth_edge[some], -1 - nth))

        # Noise made from 53 random bits stays below 38, so an unlikely subset can't be the best of its text
        # once a likely one lies above what it could reach at most.
        likely = before > UNLIKELY
        perturb(np.flatnonzero(choice & likely))
        filled = np.flatnonzero(np.diff(offsets))
        low = np.zeros(len(self.keys), bool)
        low[filled] = np.maximum.reduceat(best, offsets[filled]) < UNLIKELY + 38
        perturb(np.flatnonzero(choice & ~likely & low[rows]))
        self.paths.append((edges, spans, offsets, before, best))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def best_subset(self, r: int) -> tuple[int, int, float]:
        """Path, edge and maximum of the best subset of text ``r``."""
        found = (-1, -1, -np.inf)
        for a, (_, _, offsets, _, best) in enumerate(self.paths):
            if offsets[r] < offsets[r + 1]:
                i = offsets[r] + int(np.argmax(best[offsets[r]:offsets[r + 1]]))
                if best[i] > found[2]:
                    found = a, i, float(best[i])
        return found

    def branch(self, r: int, a: int, i: int, value: float, u: tuple[float, float]) -> tuple[tuple, int]:
        """Leave path ``a`` at its edge ``i``: the new path's first edges, and the position it has come to."""
        lat = self.lat
        edges, spans, offsets, before, best = self.paths[a]
        at = lat.start[edges[i]]
        choices = self.left.get((a, i))
        if choices is None:
            choices = np.arange(lat.first[at], lat.first[at + 1])
            choices = choices[choices != edges[i]]
        p = np.exp(lat.log_p[choices])
        edge = choices[min(int(np.searchsorted(np.cumsum(p), u[0] * p.sum(), "right")), len(p) - 1)]
        self.left[a, i] = rest = choices[choices != edge]
        best[i] = -np.inf
        if len(rest):
            location = before[i] + np.log(np.exp(lat.log_p[rest]).sum())
            best[i] = gumbel_below(value, location, u[1])
        return (np.append(edges[offsets[r]:i], edge), spans[offsets[r]:i + 1]), lat.to[edge]

    def run(self) -> list[Segmentation]:
        live = np.flatnonzero(np.diff(self.spans_of))
        top = -np.log(-np.log(uniform(self.keys, 0, -1 - 3 * self.k)))
        at, span, heads, found = self.base, np.arange(len(self.row)), {}, []
        for nth in range(self.k):
            log_prob = self.add_path(heads, *self.walk(at, span, nth), top, nth)
            edges, _, offsets, _, _ = self.paths[-1]
            found += [(r, nth, self.lat.piece[edges[offsets[r]:offsets[r + 1]]], float(log_prob[r])) for r in live]
            noise = [uniform(self.keys, nth, -1 - a * self.k) for a in (1, 2)]
            top, heads, at, span = np.full(len(self.keys), -np.inf), {}, [], []
            for r in live:
                a, i, top[r] = self.best_subset(r)
                if a >= 0 and nth + 1 < self.k:
                    heads[r], stop = self.branch(r, a, i, top[r], (noise[0][r], noise[1][r]))
                    s = heads[r][1][-1]
                    if stop < self.lat.end[stop - 1]:
                        at.append([stop])
                        span.append([s])
                    at.append(self.base[s + 1:self.spans_of[r + 1]])
                    span.append(np.arange(s + 1, self.spans_of[r + 1]))
            if not heads:
                break
            live = np.array(list(heads))
            at, span = np.concatenate(at).astype(np.int64), np.concatenate(span).astype(np.int64)
        # A path is in a sample of this size if its value passes the best one left out.
        return [Segmentation(r, nth, pieces, p, log_inclusion(p - top[r])) for r, nth, pieces, p in found]


def sample_segmentations(
    docs: DataFrame, model: bytes, samples: int = 2, seed: int = 11, id_col: str = "doc_id", text_col: str = "text",
    decoded: bool = False, copy: Column | None = None,
) -> DataFrame:
    """``samples`` distinct segmentations of every text, each a row.

    Returns id, ``sample`` (from 0, by falling perturbed value), ``pieces``
    (ids that decode to the text), ``log_prob`` of the segmentation among all
    of its text, and ``log_inclusion``, the log of the chance of being in such a
    sample given the best value left out; estimates over the samples divide by
    that chance. The draw
    depends on ``seed`` and the id alone: rows with the same id and text get
    the same rows, null ids share one draw. ``copy`` may number the rows of an id,
    which then get draws of their own from the second on. A text with fewer segmentations
    gives all of them, a null or empty text none. With ``decoded``, ``text``
    follows: what the pieces decode to, without another pass over them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(model)
        decoder = Decoder(model) if decoded else None
        # A few documents at a time, so that no copy of a whole batch is made on the way to its spans.
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            keys = batch.column(2).to_numpy().view(np.uint64)
            for texts in texts_of(marked(batch.column(1)), 300_000):
                found = sampler.sample(texts, keys[texts.first:texts.first + len(texts)], samples)
                pieces = [sampler.with_bytes(x.pieces) for x in found]
                sizes = np.cumsum([0] + [len(x) for x in pieces])
                columns = [
                    batch.column(0).take(pa.array([texts.first + x.row for x in found], pa.int64())),
                    pa.array([x.sample for x in found], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *pieces]), pa.int32())),
                    pa.array([x.log_prob for x in found], pa.float64()),
                    pa.array([x.log_inclusion for x in found], pa.float64()),
                ]
                if decoded:
                    columns.append(pa.array((decoder.text(x.tolist()) for x in pieces), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_col, "sample", "pieces", "log_prob", "log_inclusion"] + ["text"] * decoded
    kind = docs.schema[id_col].dataType.simpleString()
    key = F.xxhash64(F.lit(seed), id_col)
    if copy is not None:
        key = F.when(copy == 1, key).otherwise(F.xxhash64(F.lit(seed), id_col, copy))
    return docs.select(id_col, F.col(text_col).alias("text"), key.alias("key")).mapInArrow(
        freeing(encode), f"`{id_col}` {kind}, sample int, pieces array<int>, log_prob double, log_inclusion double" + ", text string" * decoded)


def decode_pieces(encoded: DataFrame, model: bytes, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """Replace piece ids by the text they stand for; null ids give a null text.

    Decoding restores every text exactly, except that a word mark in it comes
    back as the space it stands for.
    """
    at = encoded.columns.index(pieces_col)
    fields = [f"`{text_col if i == at else f.name}` {'string' if i == at else f.dataType.simpleString()}"
              for i, f in enumerate(encoded.schema.fields)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            columns = batch.columns
            columns[at] = pa.array(
                (decoder.text(ids.values.to_pylist()) if ids.is_valid else None for ids in columns[at]), pa.string())
            yield pa.RecordBatch.from_arrays(columns, [text_col if i == at else n for i, n in enumerate(batch.schema.names)])

    return encoded.mapInArrow(freeing(decode), ", ".join(fields))


def segment(docs: DataFrame, copy: Column | None = None) -> DataFrame:
    """Two sampled segmentations of every document, with the length of the text that each decodes to."""
    found = sample_segmentations(docs, read_model(), decoded=True, copy=copy)
    return found.withColumn("n_chars", F.length("text").cast("long")).drop("text")


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document of the corpus."""
    return segment(read_documents(spark, tables_dir, "doc_id", "text"))
