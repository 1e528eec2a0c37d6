"""Helpers shared by the corpus operators: staged tables and vectorised words.

Words are found on the UTF-8 bytes of a whole Arrow batch at once. Every
separator is an ASCII byte, so no multi-byte character is ever cut.
"""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import work_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D  # an odd multiplier, so that it has an inverse modulo 2**64


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Later jobs then start from the stored rows, whichever executors are lost.
    """
    path = work_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system: a worker lives on after its task, and the next one may need the room."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def freeing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on the batches of a task, with all that it built released at the end."""

    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        release_memory()

    return run


def one_row_per_id(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the first row, by its values, of each id that stands in several rows; rows without an id go.

    Texts move only for the repeated ids, which are listed first.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    repeated = stage(docs.groupBy(id_col).count().where("count > 1").select(id_col), "repeated")
    first = docs.join(repeated, id_col, "left_semi").groupBy(id_col).agg(F.min(F.struct(*[F.col(f"`{c}`") for c in docs.columns])).alias("row"))
    return docs.join(repeated, id_col, "left_anti").select(docs.columns).union(first.select("row.*"))


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, or some of its columns."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return df.select(*columns) if columns else df


def one_space(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    words = F.trim(one_space(text))
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "))) + 1).cast("long")


@dataclass
class Texts:
    """The texts of some rows as one byte array; row i holds ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int  # number of the first row within its batch

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def texts_of(column: pa.Array, most_bytes: int = 1_000_000) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``most_bytes``; null counts as empty.

    A longer text forms a run of its own. Arrays over the bytes and words of a
    run take some 50 times its size, in every worker at once.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most_bytes, "right")) - 1)
        yield Texts(data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row], row)
        row = stop


def byte_table(pattern_bytes: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


NOT_SPACE = ~byte_table(b" \t\n\x0b\x0c\r")


def word_spans(texts: Texts, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of all words: maximal runs of ``in_word`` bytes within one text."""
    inside = in_word[texts.data]
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    before[filled] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[filled[1:] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = x ^ (x >> np.uint64(31))
    x = x * _MIX
    return x ^ (x >> np.uint64(29))


class SpanHash:
    """64-bit hashes of byte spans; ASCII capitals count as small letters if ``fold``.

    Short spans are hashed from prefix sums, all at once. In long ones such sums
    can cancel out, whatever the multiplier, so these are hashed one by one.
    """

    most_short = 64  # bytes

    def __init__(self, fold: bool = False):
        self.fold = fold
        self.values = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
        if fold:
            self.values[65:91] = self.values[97:123]
        self.powers = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            with np.errstate(over="ignore"):
                for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 2**64))):
                    steps = np.full(n, base, np.uint64)
                    steps[0] = 1
                    setattr(self, name, np.cumprod(steps))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        with np.errstate(over="ignore"):
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
            out = mixed((sums[ends] - sums[starts]) * self.inverse[starts])
        for i in np.flatnonzero(ends - starts > self.most_short).tolist():
            span = data[starts[i]:ends[i]].tobytes()
            out[i] = xxhash.xxh3_64_intdigest(span.lower() if self.fold else span)
        return out
