"""Language identification and page texts: held-out accuracy on documents and pages with known answers."""

from __future__ import annotations

import html
import random
import re

from roadflow.llm import html_text, language_id


def test_held_out_languages(spark, tables_dir):
    found = language_id.document_languages(spark, tables_dir)
    truth = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(spark):
    samples = {"de": b"der die das und nicht mit von " * 20, "en": b"the and that with from this " * 20}
    docs = spark.createDataFrame([(None,), ("",), ("12 !!",), ("and that with from this the and that with",), ("und nicht mit der " * 5000,)], "text string")
    found = [r.x for r in docs.select(language_id.identify(docs.text, samples).alias("x")).collect()]
    assert [r.lang for r in found] == ["und", "und", "und", "en", "de"]
    assert [r.rejected for r in found] == [True, True, True, False, False]
    assert all(r.x.lang == "und" for r in docs.select(language_id.identify(docs.text, {}).alias("x")).collect())


def test_mixed_and_unknown_languages_are_rejected(spark, tables_dir):
    """Mixed texts are halves of two documents; the unknown language is made up by exchanging letters."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    by_lang: dict[str, list[list[str]]] = {}
    for r in docs.where(language_id.held_out()).orderBy("doc_id").collect():
        if len((r.text or "").split()) >= 80:
            by_lang.setdefault(r.lang, []).append(r.text.split())
    exchanged = str.maketrans("abcdefghijklmnopqrstuvwxyz", "qzjxkvbwpygfmucldhrsnioeat")
    rows = [("clean", " ".join(w[:80])) for texts in by_lang.values() for w in texts]
    rows += [("mixed", " ".join(a[:40] + b[:40])) for x in by_lang for y in by_lang if x < y for a, b in zip(by_lang[x], by_lang[y])]
    rows += [("unknown", " ".join(w[:80]).lower().translate(exchanged)) for w in by_lang["en"]]
    found = spark.createDataFrame(rows, "kind string, text string").select("kind", language_id.learned_identity(docs).alias("x")).collect()
    share = {k: sum(r.x.rejected for r in found if r.kind == k) / sum(r.kind == k for r in found) for k in ("clean", "mixed", "unknown")}
    assert share["clean"] <= 0.08 and share["mixed"] >= 0.75 and share["unknown"] >= 0.95, share


def test_long_texts_are_as_clear_as_short_ones(spark, tables_dir):
    """Long texts are held-out documents of one language, joined."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    by_lang: dict[str, list[str]] = {}
    for r in docs.where(language_id.held_out()).where("lang is not null and length(text) between 500 and 8000").orderBy("doc_id").collect():
        texts = by_lang.setdefault(r.lang, [""])
        texts[-1] += " " + r.text
        if len(texts[-1]) > 30_000:
            texts.append("")
    rows = [(lang, text) for lang, texts in by_lang.items() for text in texts[:-1]]
    found = spark.createDataFrame(rows, "lang string, text string").select("lang", language_id.learned_identity(docs).alias("x")).collect()
    assert len(found) >= 5 and all(r.x.lang == r.lang for r in found)
    assert sum(r.x.rejected for r in found) <= 0.1 * len(found)


def test_texts_of_close_languages_are_not_rejected(spark):
    """Four made-up languages, two of which share most of their words."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvz", k=rng.randint(3, 8))) for _ in range(3000)]
    vocabulary = {"a": words[:1000], "b": words[200:1200], "c": words[1200:2100], "d": words[2100:]}
    rows = [(i, " ".join(rng.choices(vocabulary["abcd"[i % 4]], k=150)), "abcd"[i % 4]) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.where(language_id.held_out()).select("lang", language_id.learned_identity(docs).alias("x")).collect()
    for lang in "abcd":
        own = [r.x for r in found if r.lang == lang]
        assert sum(not x.rejected and x.lang == lang for x in own) >= 0.85 * len(own), lang


def test_nothing_is_learned_from_an_empty_table(spark):
    assert language_id.learn(spark.createDataFrame([], "doc_id long, text string, lang string")) == {}


def test_articles_of_stored_pages(spark, tables_dir):
    for r in html_text.page_texts(spark, tables_dir).join(
            spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "html"), "page_id").collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        assert r.text == " ".join(html.unescape(re.sub("<[^>]+>", " ", re.sub("</?b>", "", article))).split())
        assert r.n_chars == len(r.text)


def test_labels_of_pages_generated_after_training():
    net, rng, right, total = html_text.trained_labeller(), random.Random(123), 0, 0
    for _ in range(60):
        page, labels = html_text.generated_page(rng)
        found = html_text.blocks(page)
        scores = net.scores(*html_text.padded([html_text.vectors(found)]))[0]
        right += sum((s > 0.5) == y for s, y in zip(scores, labels))
        total += len(labels)
    assert right >= 0.97 * total


def test_odd_pages(spark):
    """Pages made up for the test."""
    pages = [(1, None, "x"), (2, "", None), (3, "<script>if (a < b) f('</p>')</script><main><p>One &amp;\n two<br>three</p></main>", "y"),
             (4, "<main><p>" + "long text " * 50000 + "</p></main>", "z"), (4, "<nav><a href='/'>Home</a></nav>", "z")]
    rows = html_text.extract_text(spark.createDataFrame(pages, "page_id int, html string, n_chars string")).collect()
    assert [r.text for r in rows] == ["", "", "One & two three", ("long text " * 50000).strip(), ""]
    assert [r.n_chars for r in rows] == ["x", None, "y", "z", "z"]


def test_self_closing_drawings_and_custom_elements_leave_the_article():
    """Pages made up for the test."""
    article = "<article><p>The whole story</p></article>"
    for before in ("<svg class='a>b' width=\"1\"/>", "<svg/>", "<svg><path d='M0'/><text>no</text></svg>", "<select-menu></select-menu>",
                   "<template-part />", "<template-part></template-part>", "<select><option>no</option></select>"):
        for after in ("", "<svg><text>no</text></svg>", "<select></select><template></template>"):
            assert [text for _, text, _ in html_text.blocks(before + article + after)] == ["The whole story"], before


def test_markup_ends_where_a_browser_ends_it():
    """Pages made up for the test."""
    pages = {
        "<p title=it's>First don't stop here</p><p title='a>b'>Second</p>": ["First don't stop here", "Second"],
        "<p class=a/b>One</p ><P\nID = 'x' hidden>Two</P x='>'>": ["One", "Two"],
        "1 < 2 <3 <!-- > -->and<!doctype x><?php ?></ x> 4<!--": ["1 < 2 <3 and 4"],
        "<script>'</scripts>'</SCRIPT >kept<style>no": ["kept"],
        f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#x42;": ["A \ufffd B"],
        "kept <a href='never closed>gone": ["kept"],
    }
    for page, expected in pages.items():
        assert [text for _, text, _ in html_text.blocks(page)] == expected, page


def test_malformed_pages_take_linear_time():
    """Pages made up for the test: at 50,000 repeats, quadratic work would take many minutes."""
    for part in ("<a ", "<div>", "<div>x", "<p><div><span>x</p>", "<b x='", "<!-", "</", "<li><a>x", "<svg/>"):
        html_text.blocks(part * 50_000)
    html_text.blocks("<p><div>" + "<span>" * 30_000 + "<p>x</p>" * 30_000)


def test_a_column_with_the_name_of_the_text_gives_way(spark):
    """Rows made up for the test."""
    pages = spark.createDataFrame([("<main><p>New words of a story</p></main>", "old", 1)] * 2, "html string, text string, `odd ``name` int")
    assert [tuple(r) for r in html_text.extract_text(pages).collect()] == [("New words of a story", 1)] * 2
