"""Language identification by compression.

Each language has a dictionary of raw sample text. A text belongs to the
language whose dictionary lets Zstandard compress it smallest; where another
language comes closer than is usual for texts of that language and length, as
with mixed or unknown languages, the text is rejected.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.common import read_documents, release_memory

UNDETERMINED = "und"
HALVED = 128  # bytes from which the halves of a text are also judged by themselves
PASSAGE = 4096  # bytes; longer texts are compressed in passages, since they'd come to resemble themselves more than any dictionary
NARROW = 0.6  # a margin below this share of the usual one is too narrow,
FEW = 0.05  # unless more than this share of labelled texts have such a one
CLEAR = 0.05  # the least margin by which halves belong to different languages
NO_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str) -> bytes:
    """Small letters with one space between words; digits, signs and layout say nothing about the language."""
    return NO_LETTERS.sub(" ", text.lower()).encode()


def first_by_hash(rows: DataFrame, texts_per_language: int, id_col: str, lang_col: str) -> DataFrame:
    """``id``, ``lang`` and place of each language's rows with the smallest hashed ids."""
    by_hash = Window.partitionBy("lang").orderBy("key", "id")
    return (
        rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("key"))
        .withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= texts_per_language)
    )


def sample_dictionaries(
    labelled: DataFrame, texts_per_language: int = 200, dictionary_bytes: int = 120_000,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> dict[str, bytes]:
    """Raw dictionaries from a bounded sample: at most so many texts a language, cut at so many bytes.

    The texts are those with the smallest hashed ids. Rows without language,
    text or id are not used. Ids are chosen first, so that only the sample's
    texts are read; partial ranks keep a language's rows from meeting in one task.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    nth = {(r.id, r.lang): r.nth for r in first_by_hash(rows, texts_per_language, id_col, lang_col).collect()}
    ids = list({i for i, _ in nth})
    texts = (
        rows.where(F.col(id_col).isin(ids))
        .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.substring(text_col, 1, dictionary_bytes).alias("text")).collect()
        if ids else []
    )
    found: dict[str, bytes] = {}
    for r in sorted(texts, key=lambda r: (r.lang, nth.get((r.id, r.lang), 0), r.text)):
        room = dictionary_bytes - len(found.setdefault(r.lang, b""))
        # A sample text takes a limited share, so that a very long one can't fill the dictionary alone.
        found[r.lang] += letters(r.text)[:min(room, dictionary_bytes // 20)]
    return {lang: text for lang, text in found.items() if text}


def compressors(dictionaries: dict[str, bytes], level: int) -> list[zstandard.ZstdCompressor]:
    """One compressor for each language, in code-point order."""
    found = []
    for lang in sorted(dictionaries):
        content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        found.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False))
    return found


def compressed_sizes(looks: list[zstandard.ZstdCompressor], raw: bytes) -> list[int]:
    """The size of ``raw`` under each compressor, summed over passages of equal length."""
    length = -(-len(raw) // -(-len(raw) // PASSAGE))
    passages = [raw[i:i + length] for i in range(0, len(raw), length)]
    return [sum(len(c.compress(passage)) for passage in passages) for c in looks]


def usual_margins(
    labelled: DataFrame, dictionaries: dict[str, bytes], level: int = 12, texts_per_language: int = 200, least_pieces: int = 20,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> dict[str, dict[int, tuple[float, float]]]:
    """For each language, the low and the median margin of labelled texts over the next language, by the number of bits of their length.

    Beginnings and ends of several lengths, up to a passage, are taken from a
    bounded sample of texts, which should not be in the dictionaries. A margin
    is a share of the size under the text's own language; a share ``FEW`` of
    them lies below the low one. Where a language has few examples of a length,
    those of all languages count; where these are few too, the length is left out.
    """
    languages = sorted(dictionaries)
    rows = labelled.where(F.col(lang_col).isin(languages) & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    ids = [r.id for r in first_by_hash(rows, texts_per_language, id_col, lang_col).select("id").distinct().collect()] if len(languages) > 1 else []
    if not ids:
        return {}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        looks = compressors(dictionaries, level)
        for batch in batches:
            found = []
            for text, lang in zip(batch["text"], batch["lang"]):
                raw, size = letters(text), 24
                while size <= min(len(raw), PASSAGE):
                    for passage in (raw[:size], raw[-size:]):
                        sizes = compressed_sizes(looks, passage)
                        own = sizes.pop(languages.index(lang))
                        found.append((lang, size.bit_length(), (min(sizes) - own) / own))
                    size *= 2
            yield pd.DataFrame(found, columns=["lang", "bits", "margin"])

    margins = (
        rows.where(F.col(id_col).isin(ids)).select(F.substring(text_col, 1, 100_000).alias("text"), F.col(lang_col).alias("lang"))
        .mapInPandas(measure, "lang string, bits int, margin double").rollup("bits", "lang")
        .agg(F.percentile("margin", F.lit(FEW)).alias("low"), F.median("margin").alias("usual"), F.count("*").alias("n"))
    )
    found: dict[str | None, dict[int, tuple[float, float]]] = {}
    for r in margins.where(F.col("bits").isNotNull() & (F.col("n") >= least_pieces)).collect():
        found.setdefault(r.lang, {})[r.bits] = (r.low, r.usual)
    return {lang: found[None] | found.get(lang, {}) for lang in languages} if found else {}


def identify(
    text: Column, dictionaries: dict[str, bytes], levels: tuple[int, int] = (5, 12),
    margins: dict[str, dict[int, tuple[float, float]]] | None = None,
) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for a text column.

    Texts are compressed at the first level and, where the runner-up is larger
    by less than ``NARROW`` of the usual margin for the text's language and
    length, and by less than the low one, again at the second; a margin that
    stays so narrow rejects the text, and so do halves that clearly belong to
    different languages. ``margins`` are those of ``usual_margins``, by
    default 0.2. ``score`` falls to one half
    as the runner-up comes equal. A null text or one without letters is ``und``
    with score 0 and rejected; so is every text if there are no dictionaries.
    Equal sizes go to the first language in code-point order.
    """
    languages = sorted(dictionaries)
    margins = margins or {lang: {0: (0.2, 0.2)} for lang in languages}
    bits = {lang: sorted(found) for lang, found in margins.items()}

    @F.pandas_udf("lang string, score double, rejected boolean")
    def by_size(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        quick, thorough = [compressors(dictionaries, level) for level in levels]

        def usual(i: int, length: int) -> tuple[float, float]:
            known = bits[languages[i]]
            return margins[languages[i]][known[max(0, bisect_right(known, min(length, PASSAGE - 1).bit_length()) - 1)]]

        def narrow(margin: float, i: int, length: int) -> bool:
            low, median = usual(i, length)
            return margin < max(min(low, NARROW * median), 0.001)  # equal sizes are always too near

        def clear(margin: float, i: int, length: int) -> bool:
            return margin >= max(NARROW * usual(i, length)[1], CLEAR)

        def lead(sizes: list[int]) -> tuple[float, int]:
            (best, i), (second, _) = sorted((size, i) for i, size in enumerate(sizes))[:2]
            return (second - best) / best, i

        def decide(one: str | None) -> tuple[str, float, bool]:
            raw = letters(one or "")
            if not languages or not raw.strip():
                return UNDETERMINED, 0.0, True
            if len(languages) == 1:
                return languages[0], 1.0, False
            half = len(raw) // 2 if len(raw) >= HALVED else len(raw)
            parts = [part for part in (raw[:half], raw[half:]) if part]
            sizes = [compressed_sizes(quick, part) for part in parts]
            leads = [(*lead(own), len(part)) for own, part in zip(sizes, parts)]
            mixed = len({i for margin, i, length in leads if clear(margin, i, length)}) > 1
            margin, i = lead([sum(own) for own in zip(*sizes)])
            if narrow(margin, i, len(raw)) and not mixed:
                margin, i = lead(compressed_sizes(thorough, raw))
            return languages[i], 1.0 - 0.5 * 2.0 ** (-100.0 * margin), mixed or narrow(margin, i, len(raw))

        for texts in batches:
            yield pd.DataFrame([decide(one) for one in texts], columns=["lang", "score", "rejected"])
        del quick, thorough
        release_memory()

    # Declared so, a filter on the result doesn't compress every text again.
    return by_size.asNondeterministic()(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that nothing is learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def for_margins(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that margins are learned from, and dictionaries are not."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 1


def learn(docs: DataFrame) -> dict[str, bytes]:
    """Dictionaries from the documents that are neither held out nor kept for margins."""
    return sample_dictionaries(docs.where(~held_out() & ~for_margins()))


def learned_identity(docs: DataFrame) -> Column:
    """``identify`` for the texts of ``docs``, with dictionaries and margins learned from them."""
    dictionaries = learn(docs)
    return identify(F.col("text"), dictionaries, margins=usual_margins(docs.where(for_margins()), dictionaries))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; held-out documents measure its accuracy."""
    docs = read_documents(spark, tables_dir, "doc_id", "text", "lang")
    found = docs.select("doc_id", held_out().alias("held_out"), learned_identity(docs).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear, ``lang`` set to it."""
    found = docs.withColumn("lang", learned_identity(docs))
    return found.where(~F.col("lang.rejected")).withColumn("lang", F.col("lang.lang"))
