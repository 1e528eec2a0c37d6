"""Chats as token sequences with a loss mask.

Roles and texts are encoded each on their own, and the marks of the template
enter as reserved ids behind the vocabulary, so no text can forge a mark. A
mark's string inside a text is escaped too, which keeps the rendered text of a
chat unambiguous; :func:`read_chats` takes it apart again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<s>", "</s>"
# The mark that opens a turn of each role; other roles are spelled out between the last two marks.
OPENERS = {"user": "[INST]", "assistant": "[/INST]", "system": "[SYS]"}
ROLE, TEXT = "[ROLE]", "[/ROLE]"
MARKS = [START, END, *OPENERS.values(), ROLE, TEXT]

_NAMES = r"(/?s>|/?INST\]|SYS\]|/?ROLE\])"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _NAMES)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _NAMES)
_MARK = re.compile("(" + "|".join(re.escape(mark) for mark in MARKS) + ")")


def escape(text: str) -> str:
    """``text`` with one more backslash behind the bracket of every mark in it, escaped ones included."""
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _UNESCAPE.sub(r"\1\2\3", text)


def read_tokenizer(path: str | None = None) -> str:
    """The definition of a byte-level tokenizer; by default the one of 50k pieces in ``$TOKENIZER_DIR``.

    The driver reads the file and ships its text with the tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class ChatCodec:
    """Turns chats into ids and back, for one tokenizer that loses no character."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.first = self.tokenizer.get_vocab_size()
        self.ids = {mark: self.first + i for i, mark in enumerate(MARKS)}

    def encode(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chat and which of them are an assistant's text."""
        segments, learnt = [START], [False]
        for role, text in turns:
            if role in OPENERS:
                segments.append(OPENERS[role])
            else:
                segments += [ROLE, escape(role), TEXT]
            segments += [escape(text), END]
            learnt += [False] * (len(segments) - len(learnt) - 2) + [role == "assistant", False]
        # No escaped text equals a mark, so the marks are the segments that equal one.
        plain = [s for s in segments if s not in self.ids]
        encoded = iter(self.tokenizer.encode_batch(plain, add_special_tokens=False))
        parts = [[self.ids[s]] if s in self.ids else next(encoded).ids for s in segments]
        ends = np.cumsum([len(part) for part in parts])
        change = np.zeros(ends[-1] + 1, np.int64)
        np.add.at(change, ends[:-1][learnt[1:]], 1)
        np.add.at(change, ends[learnt], -1)
        return np.concatenate([np.array(part, np.int32) for part in parts]), np.cumsum(change[:-1]) > 0

    def render(self, ids: np.ndarray) -> str:
        """The text that ids stand for, marks included."""
        marks = np.flatnonzero(ids >= self.first)
        edges = np.unique(np.concatenate(([0], marks, marks + 1, [len(ids)])))
        runs = [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]
        return "".join(MARKS[run[0] - self.first] if run[0] >= self.first else self.tokenizer.decode(run.tolist(), skip_special_tokens=False) for run in runs)

    def learnt(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """The text under the loss mask, as it was before escaping."""
        edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
        return "".join(unescape(self.render(ids[a:b])) for a, b in zip(edges[::2], edges[1::2]))


def parse(rendered: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a rendered chat."""
    parts = _MARK.split(rendered)
    roles = {mark: role for role, mark in OPENERS.items()}
    turns, role = [], ""
    for mark, text in zip(parts[1::2], parts[2::2]):
        if mark in roles:
            turns.append((roles[mark], unescape(text)))
        elif mark == ROLE:
            role = unescape(text)
        elif mark == TEXT:
            turns.append((role, unescape(text)))
    return turns


def format_chats(rows: DataFrame, tokenizer: str, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each chat: its id, ``tokens``, and ``loss_mask``, true for the tokens of the assistant's texts.

    ``rows`` hold one turn each. Turns ascend by number, null first; equal
    numbers by role and text, and repeated rows are turns of their own. A null
    role or text counts as empty, chats without an id form one chat, and other
    columns are ignored. A chat is one sequence, so it must fit a task's memory.
    """
    columns = {"turn": F.col(turn), "role": F.coalesce(F.col(role), F.lit("")), "text": F.coalesce(F.col(text), F.lit(""))}
    turns = rows.groupBy(F.col(chat).alias(chat)).agg(F.sort_array(F.collect_list(F.struct(*[c.alias(n) for n, c in columns.items()]))).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(tokenizer)
        for batch in batches:
            tokens, masks = [], []
            for chat_turns in batch.column(1):
                ids, mask = codec.encode([(t["role"], t["text"]) for t in chat_turns.as_py()])
                tokens.append(ids)
                masks.append(mask)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))], [chat, "tokens", "loss_mask"])

    kind = rows.schema[chat].dataType.simpleString()
    return turns.mapInArrow(encode, f"`{chat}` {kind}, tokens array<int>, loss_mask array<boolean>")


def read_chats(chats: DataFrame, tokenizer: str, chat: str = "conv_id") -> DataFrame:
    """What formatted chats say: id, ``rendered`` text, ``turns`` (``role``, ``text``) parsed from it, and the ``learnt`` text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(tokenizer)
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            rendered, turns, learnt = [], [], []
            for tokens, mask in zip(batch.column(1), batch.column(2)):
                ids, mask = tokens.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                rendered.append(codec.render(ids))
                turns.append([{"role": r, "text": t} for r, t in parse(rendered[-1])])
                learnt.append(codec.learnt(ids, mask))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rendered, pa.string()), pa.array(turns, turn), pa.array(learnt, pa.string())],
                                             [chat, "rendered", "turns", "learnt"])

    kind = chats.schema[chat].dataType.simpleString()
    return chats.select(chat, "tokens", "loss_mask").mapInArrow(decode, f"`{chat}` {kind}, rendered string, turns array<struct<role: string, text: string>>, learnt string")
