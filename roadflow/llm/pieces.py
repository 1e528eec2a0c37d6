"""SentencePiece vocabularies as arrays, and the cuts that no piece crosses.

Texts are held as UTF-8 with the word mark written as a space, one of which
stands before every text. Two neighbouring bytes that occur side by side in no
piece can never be merged, so a text falls into short spans that are encoded
independently and, being few, only once each.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadflow.llm.common import SpanHash, Texts

MARK = "▁"
LONGEST_MARKS = 16  # marks in the longest piece made of nothing else


def read_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model; by default the 32k byte-fallback model in ``$TOKENIZER_DIR``.

    The driver reads the file and ships its bytes with the tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class Pieces:
    """The pieces of a BPE model with byte fallback, and which neighbouring bytes a piece may hold."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = sp.get_piece_size()
        self.text = [sp.id_to_piece(i).replace(MARK, " ") for i in range(self.size)]
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.ids = {t: i for i, t in enumerate(self.text)
                    if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        self.score = np.array([sp.get_score(i) for i in range(self.size)])
        self.char_ids = np.full(0x110000, -1, np.int32)
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for t, i in self.ids.items():
            raw = np.frombuffer(t.encode(), np.uint8)
            self.joined[raw[:-1], raw[1:]] = True
            if len(t) == 1:
                self.char_ids[ord(t)] = i
        self.joined = self.joined.ravel()
        self.hash = SpanHash()

    def spans(self, texts: Texts) -> np.ndarray:
        """Start offsets of the spans of all texts, from first to last."""
        data = texts.data
        cut = np.ones(len(data), bool)
        np.logical_not(self.joined[data[:-1].astype(np.uint16) * 256 + data[1:]], out=cut[1:])
        cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        # Merging fills long runs of marks from the left, one longest piece after the other.
        space = np.flatnonzero(data == 32)
        if len(space):
            first = np.flatnonzero((np.diff(space, prepend=-2) != 1) | np.isin(space, texts.offsets))
            nth = np.arange(len(space)) - np.repeat(first, np.diff(first, append=len(space)))
            cut[space[nth % LONGEST_MARKS == 0]] |= nth[nth % LONGEST_MARKS == 0] > 0
        return np.flatnonzero(cut)


def marked(column: pa.Array) -> pa.Array:
    """Texts in the form the spans are cut from; null and empty texts stay empty."""
    column = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), MARK, " ")
    return pc.if_else(pc.equal(pc.binary_length(column), 0), column, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), column, pa.scalar(" ", pa.large_string())))


def code_points(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of some byte spans laid end to end, and the offsets of the spans in them."""
    sizes = ends - starts
    at = np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
    raw = data[at]
    heads = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    codes = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return codes, heads[np.concatenate(([0], np.cumsum(sizes)))]
