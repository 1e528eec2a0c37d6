"""Main text of web pages, chosen block by block with the whole page in view.

A page is cut into its leaf blocks. Hashed vectors of each block's tag path and
words run through a bidirectional LSTM, which labels every block as main text
or not. The network is small, written in numpy, and trained from generated
pages whose blocks are labelled by the part of the page they stand in.
"""

from __future__ import annotations

import functools
import html
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 128, 16

# Every alternative matches wherever it begins, without backtracking, so a page is read once from front to back.
SPACE = r"\t\n\f\r "
MARKUP = regex.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<close>/?)(?P<tag>[a-z][^" + SPACE + r"/>]*+)"
    r"(?:[" + SPACE + r"/]*+(?P<name>[^" + SPACE + r"/>][^" + SPACE + r"/>=]*+)"
    r"(?P<value>(?:[" + SPACE + r"]*+=[" + SPACE + r"]*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^" + SPACE + r">]*+))?+))*+"
    r"(?P<rest>[" + SPACE + r"/]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    regex.IGNORECASE | regex.DOTALL)
# Elements whose content is never shown as text, with the pattern of their end.
SKIPPED = {tag: regex.compile(rf"</{tag}(?=[{SPACE}/>])[^>]*+>?", regex.IGNORECASE)
           for tag in "script style title textarea noscript template iframe svg select".split()}
LONG_NUMBER = regex.compile(r"(?<=&#)[0-9]{9,}+")
WORD = regex.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
CONTAINERS = frozenset("ul ol table div section article".split())


class OpenTags:
    """The tags open at a place of a page, with the hashed names on their path; each tag is added and removed once."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, list[int]]] = []
        self.places: dict[str, list[int]] = {}  # of each tag within the stack
        self.containers: list[int] = []
        self.path: dict[int, int] = {}  # how often each hashed name is open

    def open(self, tag: str, names: list[str]) -> None:
        hashed = [zlib.crc32(name.encode()) % PATH_SIZE for name in (tag, *("." + n for n in names))]
        self.places.setdefault(tag, []).append(len(self.stack))
        if tag in CONTAINERS:
            self.containers.append(len(self.stack))
        self.stack.append((tag, hashed))
        for h in hashed:
            self.path[h] = self.path.get(h, 0) + 1

    def close(self, tag: str, across_containers: bool = True) -> None:
        """Close the innermost ``tag`` and all that stands open within it, if there is one."""
        places = self.places.get(tag)
        if not places or not across_containers and self.containers and self.containers[-1] > places[-1]:
            return
        last = places[-1]
        while len(self.stack) > last:
            inner, hashed = self.stack.pop()
            self.places[inner].pop()
            if inner in CONTAINERS:
                self.containers.pop()
            for h in hashed:
                self.path[h] -= 1
                if not self.path[h]:
                    del self.path[h]


def blocks(page: str) -> list[tuple[tuple[int, ...], str, float]]:
    """The leaf blocks of a page: hashed names on the tag path, text with single spaces, share of linked characters.

    Tags and their attributes end where a browser ends them, so a tag that is never finished reaches to the end of the page.
    """
    found, tags, parts, linked = [], OpenTags(), [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if tags.places.get("a"):
            linked += len(text)

    def end_block() -> None:
        nonlocal linked
        # Numbers of more digits than any character has are cut to a length that still names none.
        source = LONG_NUMBER.sub(lambda m: m[0].lstrip("0")[:8] or "0", "".join(parts))
        text = " ".join(html.unescape(source).split())
        if text:
            found.append((tuple(tags.path), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    at = 0
    while m := MARKUP.search(page, at):
        add(page[at:m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        closed = (m["rest"] or "").endswith("/")
        if tag in SKIPPED and not m["close"]:
            if tag != "svg" or not closed:
                end = SKIPPED[tag].search(page, at)
                at = end.end() if end else len(page)
            continue
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            end_block()
        if m["close"]:
            tags.close(tag)
        elif tag not in VOID and not closed:
            if tag in CLOSED_BY_NEXT:
                tags.close(tag, across_containers=False)
            values = (v for n, v in zip(m.captures("name"), m.captures("value")) if n.lower() in ("class", "id", "role"))
            tags.open(tag, WORD.findall(" ".join(values).lower()))
    add(page[at:])
    end_block()
    return found


def vectors(page: list[tuple[tuple[int, ...], str, float]]) -> np.ndarray:
    """One row for each block: hashed path names, hashed words, length, links and place."""
    out = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 3), np.float32)
    for i, (path, text, linked) in enumerate(page):
        out[i, list(path)] = 1.0
        words = text.lower().split()
        hashed = np.bincount([zlib.crc32(w.encode()) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        out[i, PATH_SIZE:-3] = hashed / len(words)
        out[i, -3:] = np.log1p(len(words)) / 5, linked, (i + 1) / len(page)
    return out


class Labeller:
    """A bidirectional LSTM with a logistic output for each step of padded sequences."""

    def __init__(self, size: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda a, b: (rng.normal(0, 1, (a, b)) / np.sqrt(a)).astype(np.float32)
        self.weights = {}
        for d in "fb":
            self.weights |= {f"x{d}": draw(size, 4 * HIDDEN), f"h{d}": draw(HIDDEN, 4 * HIDDEN), f"c{d}": np.zeros(4 * HIDDEN, np.float32)}
        self.weights |= {"o": draw(2 * HIDDEN, 1), "p": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        w, h = self.weights, np.zeros((len(x), HIDDEN), np.float32)
        c, out, gates_x = h.copy(), np.empty((*x.shape[:2], HIDDEN), np.float32), x @ self.weights[f"x{d}"] + w[f"c{d}"]
        for t in range(x.shape[1]):
            z = gates_x[:, t] + h @ w[f"h{d}"]
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -30, 30)))
            new = np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, 1)
            before, c_before = h, c
            c = f * c + i * new
            h = o * np.tanh(c)
            out[:, t] = h
            if keep is not None:
                keep.append((before, c_before, i, f, o, new, c))
        return out

    def _turned(self, x: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Each sequence backwards, padding left in place."""
        at = length[:, None] - 1 - np.arange(x.shape[1])
        return np.take_along_axis(x, np.where(at < 0, np.arange(x.shape[1]), at)[..., None], 1)

    def scores(self, x: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The chance of being main text for every step."""
        both = np.concatenate([self._run(x, "f"), self._turned(self._run(self._turned(x, length), "b"), length)], 2)
        return 1 / (1 + np.exp(-(both @ self.weights["o"] + self.weights["p"])[..., 0]))

    def gradients(self, x: np.ndarray, y: np.ndarray, length: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss by backpropagation through time."""
        w, steps, back = self.weights, {"f": [], "b": []}, self._turned(x, length)
        both = np.concatenate([self._run(x, "f", steps["f"]), self._turned(self._run(back, "b", steps["b"]), length)], 2)
        p = 1 / (1 + np.exp(-(both @ w["o"] + w["p"])[..., 0]))
        real = np.arange(x.shape[1]) < length[:, None]
        loss = np.where(real, p - y, 0)[..., None] / real.sum()
        out = {"o": np.einsum("bth,btk->hk", both, loss), "p": loss.sum((0, 1))}
        to_states = loss @ w["o"].T
        for d, seq, up in (("f", x, to_states[..., :HIDDEN]), ("b", back, self._turned(to_states[..., HIDDEN:], length))):
            dh = np.zeros((len(x), HIDDEN), np.float32)
            dc, dz_all, wh = dh.copy(), np.empty((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(w[f"h{d}"])
            for t in range(x.shape[1] - 1, -1, -1):
                h, c_before, i, f, o, new, c = steps[d][t]
                dh = dh + up[:, t]
                squashed = np.tanh(c)
                dc = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1)
                dz_all[:, t] = dz
                wh += h.T @ dz
                dh, dc = dz @ w[f"h{d}"].T, dc * f
            out |= {f"x{d}": np.einsum("bti,btj->ij", seq, dz_all, optimize=True), f"h{d}": wh, f"c{d}": dz_all.sum((0, 1))}
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), length.max(), pages[0].shape[1]), np.float32)
    for row, p in zip(x, pages):
        row[:len(p)] = p
    return x, length


# Where main text stands, and the parts of a page that aren't, by the names in use for them.
MAIN_PLACES = """article|main|article class="post"|div class="content"|div id="content"|div class="article-body"|div class="entry-content"
section class="story"|div class="post-body"|div id="main-content"|main role="main"|div class="text"|article class="entry"|section|div""".replace("\n", "|").split("|")
OTHER_PLACES = """nav|header|footer|aside|form|div class="sidebar"|div id="sidebar"|div class="menu"|ul class="nav"|div class="navigation"|div class="ad"
div class="ads"|div class="advert"|div class="advertisement"|div class="banner"|div class="sponsored"|div class="promo"|div class="cookie-notice"
div class="notice"|div id="cookie-banner"|div class="consent"|div class="newsletter"|div class="popup"|section class="comments"|div id="comments"
ol class="comment-list"|div class="comment"|div class="related"|div class="share"|div class="social-links"|div class="breadcrumb"|div class="footer"
div class="header"|div class="widget"|div class="subscribe"|div class="alert"|div role="navigation"|div role="banner"|section id="comments"|div class="reply"
div class="login"|div class="search"|div class="modal"|div class="copyright"|div role="complementary"|div class="top-bar"|aside class="sidebar\"""".replace("\n", "|").split("|")
OTHER_WORDS = """home about contact login register search menu share tweet follow subscribe newsletter cookies accept privacy policy terms copyright
rights reserved advertisement sponsored reply comment comments posted related read more next previous submit email password""".split()


def generated_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page and whether each of its blocks is main text; words are random letters."""
    labels: list[bool] = []
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzéüñ") for _ in range(rng.randint(1, 10)))
    words = lambda n, other: " ".join(rng.choice(OTHER_WORDS) if other and rng.random() < 0.3 else word() for _ in range(n))
    length = lambda: int(2 ** rng.uniform(0, 7))

    def part(place: str, main: bool) -> str:
        inner = []
        for _ in range(rng.randint(1, 9 if main else 6)):
            kind = rng.choice(("p", "p", "p", "h2", "li", "blockquote", "div") if main else ("p", "li", "li a", "div", "span a", "h3", "label", "button", "p"))
            tag, _, link = kind.partition(" ")
            text = words(length() if main else int(2 ** rng.uniform(0, 5)), not main)
            text = f'<a href="/{word()}">{text}</a>' if link else text
            labels.append(main)
            inner.append(f"<{tag}>{text}</{tag}>" if tag != "span" else f"<div><span>{text}</span></div>")
            if main and rng.random() < 0.06:
                inner.append(part(rng.choice(OTHER_PLACES), False))
        return f"<{place}>{''.join(inner)}</{place.split()[0]}>"

    out = [part(rng.choice(OTHER_PLACES), False) for _ in range(rng.randint(0, 4))]
    place = rng.choice(MAIN_PLACES)
    title = rng.random() < 0.8
    if title:
        labels.append(True)
    out.append(f"<{place}>" + (f"<h1>{words(rng.randint(1, 12), False)}</h1>" if title else "") + part("div", True)[5:-6])
    if rng.random() < 0.3:
        out.append(part(rng.choice(OTHER_PLACES), False))
    out.append(f"</{place.split()[0]}>")
    out += [part(rng.choice(OTHER_PLACES), False) for _ in range(rng.randint(0, 4))]
    page = "".join(out)
    for _ in range(rng.randint(0, 2)):
        page = f'<div class="{rng.choice(("wrapper", "page", "container", "row", "site", "layout"))}">{page}</div>'
    return f"<html><head><title>{word()}</title></head><body>{page}</body></html>", labels


@functools.cache
def trained_labeller(pages: int = 1200, epochs: int = 12, seed: int = 5) -> Labeller:
    """A labeller fitted to ``pages`` generated pages; the same arguments give the same network."""
    rng, examples = random.Random(seed), []
    while len(examples) < pages:
        page, labels = generated_page(rng)
        found = blocks(page)
        if len(found) == len(labels):
            examples.append((vectors(found), np.array(labels, np.float32)[:, None]))
    examples.sort(key=lambda e: len(e[0]))
    batches = [(*padded([x for x, _ in examples[i:i + 30]]), padded([y for _, y in examples[i:i + 30]])[0][..., 0]) for i in range(0, pages, 30)]
    net = Labeller(PATH_SIZE + WORD_SIZE + 3)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square, step = {k: np.zeros_like(v) for k, v in net.weights.items()}, 0
    for epoch in range(epochs):
        rng.shuffle(batches)
        for x, length, y in batches:
            step += 1
            rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, g in net.gradients(x, y, length).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                net.weights[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return net


def main_texts(pages: list[str | None], net: Labeller, together: int = 4000) -> list[str]:
    """The main text of each page; pages of similar length are labelled together."""
    cut = [blocks(page or "") for page in pages]
    out = [""] * len(pages)
    todo = sorted((i for i, found in enumerate(cut) if found), key=lambda i: len(cut[i]))
    while todo:
        some = todo[:1]
        while len(some) < len(todo) and len(cut[todo[len(some)]]) * (len(some) + 1) <= together:
            some.append(todo[len(some)])
        todo = todo[len(some):]
        scores = net.scores(*padded([vectors(cut[i]) for i in some]))
        for i, row in zip(some, scores):
            out[i] = " ".join(text for (_, text, _), score in zip(cut[i], row) if score > 0.5)
    return out


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace a column of whole pages by their main text, blocks joined by one space.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page, or one without main text, gives an empty text.
    A column that is already called ``text_col`` gives way to the new one; all
    other columns and all rows, repeated ones too, stay as they are.
    """
    if text_col.lower() != html_col.lower():
        pages = pages.drop(text_col)
    net, at = trained_labeller(), pages.columns.index(html_col)
    schema = StructType([StructField(text_col, StringType()) if i == at else f for i, f in enumerate(pages.schema.fields)])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                columns = part.columns
                columns[at] = pa.array(main_texts(columns[at].to_pylist(), net), pa.string())
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    # Numbered columns, since names with dots or backticks can't be passed on.
    return pages.toDF(*[f"c{i}" for i in range(len(schema))]).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
