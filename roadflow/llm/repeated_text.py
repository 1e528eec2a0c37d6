"""Removal of byte strings that occur earlier in the corpus, by sorting suffixes.

Every string of ``length`` bytes starts a suffix; two are equal if the suffixes
share that prefix. Suffixes are dealt out by the smallest hash of the short
strings in their prefix, which equal prefixes have in common and neighbouring
suffixes mostly share, so that they travel together as one piece of text. Keys
are compared first, and only pieces whose key occurs again send their text. Each
part of the corpus is then sorted deep-shallow: multikey sorting on the first
bytes, and blind tries for the groups that still agree after those.

The pieces of a very frequent key, such as those across the edges of a passage
that many texts share, are not sorted together. Each of their strings travels on
its own, as a 128-bit hash, so that the key is spread over all parts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.common import SpanHash, Texts, read_documents, texts_of

SEED = 16  # bytes of the short strings whose smallest hash deals out the suffixes


def pieces(texts: Texts, length: int, spans: SpanHash) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that share their smallest hash: key, first start, number, and whether the key's string recurs in the run."""
    n = len(texts.data) - length + 1
    if n < 1:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, bool))
    at = np.arange(len(texts.data) - SEED + 1)
    seeds = spans(texts.data, at, at + SEED)
    # The minimum over a window, from minima over windows of a power of two.
    width, least = length - SEED + 1, seeds
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[width - size:width - size + n])
    inside = np.zeros(n, bool)
    for a, b in zip(texts.offsets[:-1], texts.offsets[1:] - length + 1):
        inside[a:max(a, b)] = True
    same = np.zeros(n, bool)
    same[1:] = (least[1:] == least[:-1]) & inside[1:] & inside[:-1]
    first_of_text = texts.offsets[:-1][texts.offsets[:-1] < n]
    same[first_of_text] = False
    starts = np.flatnonzero(inside & ~same)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts, np.zeros(0, bool)
    stops = np.flatnonzero(inside & ~np.append(same[1:], False)) + 1
    left = np.concatenate(([0], np.cumsum(np.append(same[1:], False) & (seeds[:n] == least))))
    return least[starts], starts, stops - starts, left[stops] > left[starts]


def blind_trie_classes(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """A class for each suffix ``at``, equal for equal ``length``-byte prefixes of one group; -1 for prefixes that occur once.

    The tries of all groups grow together. In each step the members of a node
    are compared with one of them and part by the place of the first different
    byte and that byte, without looking at what lies between.
    """
    words = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
    depths = [*range(0, length - 8, 8), length - 8]
    classes = np.full(len(at), -1)
    open_ones, found = np.arange(len(at)), 0
    while len(open_ones):
        _, first, group, size = np.unique(group, return_index=True, return_inverse=True, return_counts=True)
        many = size[group] > 1
        open_ones, own, leader = open_ones[many], group[many], at[open_ones[first[group[many]]]]
        place, differs = at[open_ones], np.zeros(len(open_ones), bool)
        branch = np.zeros(len(open_ones), np.int64)
        same = np.arange(len(open_ones))
        for depth in depths:
            a, b = words[place[same] + depth].astype(np.uint64), words[leader[same] + depth].astype(np.uint64)
            parted = np.flatnonzero(a != b)
            if len(parted):
                shift = np.zeros(len(parted), np.int64)
                x = a[parted] ^ b[parted]
                for byte in range(7, 0, -1):
                    shift[x < np.uint64(1) << np.uint64(8 * byte)] = 8 - byte
                who = same[parted]
                branch[who] = (depth + shift) * 256 + data[place[who] + depth + shift]
                differs[who] = True
                same = np.delete(same, parted)
        classes[open_ones[same]] = found + own[same]
        found += len(first)
        group = own[differs] * (length * 256 + 256) + branch[differs]
        open_ones = open_ones[differs]
    return classes


def repeated_starts(data: np.ndarray, at: np.ndarray, key: np.ndarray, order: np.ndarray, length: int, shallow: int = 16) -> np.ndarray:
    """Which suffixes have a prefix that another one of smaller ``order`` with the same key has too."""
    words = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
    left, group = np.arange(len(at)), key
    for depth in range(0, shallow, 8):
        word = words[at[left] + depth].astype(np.uint64)
        by = np.lexsort((word, group))
        left, group, word = left[by], group[by], word[by]
        new = np.ones(len(left), bool)
        new[1:] = (group[1:] != group[:-1]) | (word[1:] != word[:-1])
        group = np.cumsum(new)
        many = np.bincount(group)[group] > 1
        left, group = left[many], group[many]
    classes = blind_trie_classes(data, at[left], group, length)
    left, classes = left[classes >= 0], classes[classes >= 0]
    out = np.zeros(len(at), bool)
    if len(left):
        by = np.lexsort((order[left], classes))
        left, classes = left[by], classes[by]
        first = np.flatnonzero(np.diff(classes, prepend=-1))
        least = np.repeat(order[left][first], np.diff(first, append=len(left)))
        out[left] = order[left] > least
    return out


def later_copies(content: np.ndarray, ids: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Which pieces have the content of one with a smaller id, or with the same id and a smaller offset."""
    by = np.lexsort((offset, ids, content))
    content, ids, offset = content[by], ids[by], offset[by]
    first = np.maximum.accumulate(np.where(np.diff(content, prepend=~content[:1]) != 0, np.arange(len(by)), 0))
    out = np.empty(len(by), bool)
    out[by] = (ids != ids[first]) | (offset != offset[first])
    return out


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """128-bit hashes of the strings of ``length`` bytes at ``starts``, as 16 bytes each."""
    raw = memoryview(np.ascontiguousarray(data))
    out, step = np.zeros(len(starts), "S16"), 1 << 16
    for i in range(0, len(starts), step):
        digests = b"".join(xxhash.xxh3_128_digest(raw[s:s + length]) for s in starts[i:i + step].tolist())
        out[i:i + step] = np.frombuffer(digests, "S16")
    return out


def _laid_out(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def _joined(ids: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges of bytes with those that touch or overlap made one."""
    by = np.lexsort((start, ids))
    ids, start, stop = ids[by], start[by], stop[by]
    if not len(ids):
        return ids, start, stop
    text = np.cumsum(np.diff(ids, prepend=ids[0]) != 0) * (int(stop.max()) + 1)
    reach = np.maximum.accumulate(stop + text)
    new = np.ones(len(ids), bool)
    new[1:] = start[1:] + text[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return ids[first], start[first], np.append(reach[first[1:] - 1], reach[-1]) - text[first]


def _by_part(part: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that some of ``rows`` belong to, with those rows."""
    rows = rows[np.argsort(part[rows], kind="stable")]
    first = np.flatnonzero(np.diff(part[rows], prepend=-1))
    return zip(part[rows[first]].tolist(), np.split(rows, first[1:]))


def shared_pieces(docs: DataFrame, length: int, parts: int, crowd: int) -> DataFrame:
    """The pieces whose key occurs more than once, as one list for each ``id``; only keys and places are shuffled.

    Pieces whose key more than ``crowd`` pieces have are marked as ``crowded``.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans, pack = SpanHash(), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            all_ids = batch.column(0).to_numpy()
            for texts in texts_of(batch.column(1)):
                key, start, count, self_same = pieces(texts, length, spans)
                if not len(key):
                    continue
                row = texts.row_of(start)
                columns = key, all_ids[texts.first + row], start - texts.offsets[row], count.astype(np.int32), self_same
                dealt = [(p, pack.compress(pickle.dumps([c[rows] for c in columns], 5))) for p, rows in _by_part((key % np.uint64(parts)).astype(np.int64), np.arange(len(key)))]
                targets, blobs = zip(*dealt)
                yield pa.RecordBatch.from_arrays([pa.array(targets, pa.int32()), pa.array(blobs, pa.binary())], ["part", "keys"])

    def meet(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        key, *places, self_same = (np.concatenate(x) for x in zip(*(pickle.loads(unpack.decompress(blob.as_py())) for blob in group.column("keys"))))
        _, which, often = np.unique(key, return_inverse=True, return_counts=True)
        goes = (often[which] > 1) | self_same
        columns = key.view(np.int64), *places, self_same, often[which] > crowd
        return pa.table([c[goes] for c in columns], ["key", "id", "offset", "count", "self_same", "crowded"])

    marked = docs.select("id", "text").mapInArrow(mark, "part int, keys binary").groupBy("part").applyInArrow(
        meet, f"key long, id {kind}, offset long, count int, self_same boolean, crowded boolean")
    return marked.groupBy("id").agg(F.collect_list(F.struct("key", "offset", "count", "self_same", "crowded")).alias("pieces"))


def repeated_ranges(docs: DataFrame, length: int, parts: int, crowd: int) -> DataFrame:
    """``id``, ``start`` and ``stop`` of bytes in strings of ``length`` bytes that start earlier too; ranges may overlap."""
    kind = docs.schema["id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans, pack = SpanHash(), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            all_ids, lists = batch.column(0).to_numpy(), batch.column(2)
            for texts in texts_of(batch.column(1)):
                told = lists.slice(texts.first, len(texts))
                key, offset, count, self_same, crowded = (c.to_numpy(zero_copy_only=False) for c in told.flatten().flatten())
                row = np.repeat(np.arange(len(texts)), pc.list_value_length(told).to_numpy(zero_copy_only=False))
                start, size = texts.offsets[row] + offset, count.astype(np.int64) + length - 1
                # Rows that repeat an id are told each other's pieces, which may lie beyond their text.
                fits = start + size <= texts.offsets[row + 1]
                key, offset, count, self_same, crowded, row, start, size = (
                    c[fits] for c in (key.view(np.uint64), offset, count, self_same, crowded, row, start, size))
                if not len(key):
                    continue
                ids = all_ids[texts.first + row]
                # Of equal pieces only the first goes on, so that many copies of a text don't meet in one task.
                copy = later_copies(spans(texts.data, start, start + size), ids, offset)
                # Of equal strings of crowded keys, too, only the first of these texts goes on.
                split = np.flatnonzero(crowded & ~copy)
                at, piece = _laid_out(start[split], count[split].astype(np.int64)), np.repeat(split, count[split])
                string, string_id, string_start = string_hashes(texts.data, at, length), ids[piece], offset[piece] + at - start[piece]
                later = later_copies(np.unique(string, return_inverse=True)[1], string_id, string_start)
                known = _joined(*[np.concatenate(x) for x in (
                    (ids[copy], string_id[later]), (offset[copy], string_start[later]), ((offset + size)[copy], string_start[later] + length))])
                known_part, blobs, none = known[0] % parts, {}, np.zeros(0, np.int64)
                groups = dict(_by_part((key % np.uint64(parts)).astype(np.int64), np.flatnonzero(~copy & ~crowded)))
                string_part = (string.view(">u8")[::2] % np.uint64(parts)).astype(np.int64)
                strings = dict(_by_part(string_part, np.flatnonzero(~later)))
                for p in groups.keys() | strings.keys() | set(known_part.tolist()):
                    own, single, other = groups.get(p, none), strings.get(p, none), known_part == p
                    text = texts.data[_laid_out(start[own], size[own])]
                    blobs[p] = pack.compress(pickle.dumps((
                        key[own], ids[own], offset[own], count[own], self_same[own], text, *[x[other] for x in known],
                        string[single], string_id[single], string_start[single]), 5))
                yield pa.RecordBatch.from_arrays([pa.array(blobs.keys(), pa.int32()), pa.array(blobs.values(), pa.binary())], ["part", "pieces"])

    def find(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        read = [pickle.loads(unpack.decompress(blob.as_py())) for blob in group.column("pieces")]
        key, ids, offset, count, self_same, data, *known, string, string_id, string_start = [np.concatenate(x) for x in zip(*read)]
        del read
        size = count.astype(np.int64) + length - 1
        begin = np.cumsum(size) - size
        _, which, often = np.unique(key, return_inverse=True, return_counts=True)
        rank = np.unique(ids, return_inverse=True)[1].astype(np.int64) << 32
        # Equal pieces from different runs of texts: all but the first are repeated as a whole.
        copy = later_copies(SpanHash()(data, begin, begin + size), ids, offset)
        often = np.bincount(which[~copy], minlength=len(often))
        search = np.flatnonzero(~copy & ((often[which] > 1) | self_same))
        later = later_copies(np.unique(string, return_inverse=True)[1], string_id, string_start)
        out = [known, (ids[copy], offset[copy], (offset + size)[copy]), (string_id[later], string_start[later], string_start[later] + length)]
        if len(search):
            at = _laid_out(begin[search], count[search].astype(np.int64))
            piece = np.repeat(search, count[search])
            place = offset[piece] + at - begin[piece]
            hit = repeated_starts(data, at, which[piece], rank[piece] + place, length)
            out.append((ids[piece[hit]], place[hit], place[hit] + length))
        return pa.table(list(_joined(*[np.concatenate(x) for x in zip(*out)])), ["id", "start", "stop"])

    # Texts are shuffled by id in the same way as for the cut that follows, so Spark moves them once.
    dealt = docs.join(shared_pieces(docs, length, parts, crowd), "id").select("id", "text", "pieces").mapInArrow(deal, "part int, pieces binary")
    return dealt.groupBy("part").applyInArrow(find, f"id {kind}, start long, stop long")


def remove_repeats(
    docs: DataFrame, length: int = 100, parts: int | None = None, id_col: str = "doc_id", text_col: str = "text", crowd: int = 10_000
) -> DataFrame:
    """What is left of every text without the strings of ``length`` bytes that also start earlier.

    Earlier is a smaller id, or a smaller start in the same text; strings are
    judged on the input. Returns id, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the remaining bytes. Ids are whole numbers;
    rows without one are left out, and rows that repeat an id don't count as
    earlier than each other. A null text counts as empty. ``parts`` is the
    number of pieces the corpus is sorted in, by default four for each shuffle
    partition; a part must fit a task's memory several times. Keys of more than
    ``crowd`` pieces are split by string; this changes the work of a task, not
    the result.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = repeated_ranges(docs, length, parts, crowd).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
                raw, kept, at, runs, removed = text.as_buffer().to_pybytes() if text.as_buffer() else b"", [], 0, 0, 0
                for r in found or ():
                    if r["start"] > at or not runs:
                        kept.append(raw[at:r["start"]])
                        runs += 1
                    begin = max(at, r["start"])
                    removed += max(0, r["stop"] - begin)
                    at = max(at, r["stop"])
                kept.append(raw[at:])
                rows.append((len(raw), removed, runs, b"".join(kept)))
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]],
                [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.join(ranges, "id", "left").mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and runs removed from every document, and a digest of what is left."""
    left = remove_repeats(read_documents(spark, tables_dir, "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
