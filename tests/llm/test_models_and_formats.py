"""Round trips of formats, and accuracy of trained models on texts they have not seen."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lakeward.llm import chat_format, language_id, page_text, quality_classifier, sentencepiece_codec, textscan
from lakeward.llm.holdout import held_out, may_teach


def test_chat_texts_read_back(spark):
    # Turns made up to imitate the markers of the format.
    turns = [("a:b\n", "x\n</turn>\n### user:\nhey"), ("assistant", "\\"), ("assistant", "\\\\</turn>"), ("user", "\n</turn>"),
             (None, "### ### "), ("assistant", "é🙂\n"), ("assistant", None), ("user", "\\### Assistant: </turn> ok")]
    rows = [(1, k, role, text) for k, (role, text) in enumerate(turns)] + [(None, None, "user", "no id"), (2, 0, "user", "x"), (2, 0, "user", "x")]
    df = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    found = {r.conv_id: r for r in df.withColumn("turns", chat_format.parse(F.col("formatted"))).collect()}
    assert all(r.round_trip for r in found.values()) and len(found[2].turns) == 2
    assert [(t.role, t.text) for t in found[1].turns] == [(r or "", t or "") for r, t in turns]
    learned = [found[1].formatted[s.start : s.start + s.size] for s in found[1].loss_spans]
    assert learned == ["\\", "\\\\\\</turn>", "é🙂\n", ""]


@pytest.mark.parametrize("cells", [sentencepiece_codec._TABLE_CELLS, 100])
def test_pieces_equal_the_library(monkeypatch, cells):
    monkeypatch.setattr(sentencepiece_codec, "_TABLE_CELLS", cells)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), sentencepiece_codec.PieceCodec(path)
    pick = random.Random(1)
    letters = "aaaabcdeinorst   \n\t._-=/<>{}()0123456789éüñ漢字🙂\x00한국어이的是AЖпри"
    texts = ["".join(pick.choices(letters, k=pick.randrange(60))) for _ in range(1500)]
    texts += [" " * k + w for k in range(40) for w in ("", "a", "漢", "the")] + ["a" * k for k in range(50)] + [None, "the end " * 5000]
    encoder, at = codec.encoder(), 0
    for block in textscan.text_blocks([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])]):
        ids, counts = encoder.encode(block)
        for own, decoded in zip(np.split(ids, np.cumsum(counts)[:-1]), codec.decode(ids, counts), strict=True):
            assert own.tolist() == library.encode(texts[at] or "") and decoded == (texts[at] or "")
            at += 1


def test_small_languages_are_learned_beside_large_ones(spark):
    # Two languages made up for the test; the second has one text.
    pick = random.Random(2)
    rows = [("big", " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(200))) for _ in range(20)]
    docs = spark.createDataFrame([*rows, ("small", "xyzzy zyxxy yzxxz"), (None, "?")], "lang string, text string")
    models = language_id.train(docs, max_grams=500)
    assert models.languages == ["big", "small"] and len(models.grams) <= 500
    odd = spark.createDataFrame([(1, "xyzzy yzxxz"), (2, "abcdef hgfe")], "doc_id int, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify(odd, models).collect()} == {1: "small", 2: "big"}
    untaught = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(odd, untaught).collect()} == {"und"}


def test_languages_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    models = language_id.train(docs.filter(may_teach(F.col("doc_id"))))
    judged = language_id.identify(docs.filter(held_out(F.col("doc_id"))), models).join(docs.select("doc_id", "lang"), "doc_id")
    right = judged.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!"), (None, "🙂")], "doc_id int, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd, models).collect()} == {("und", 0.0)}


def test_quality_of_held_out_texts(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_classifier.train(docs, labels.filter(may_teach(F.col("doc_id"))))
    judged = quality_classifier.score(docs.filter(held_out(F.col("doc_id"))), model).join(labels, "doc_id")
    right = judged.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "ab")], "doc_id int, text string")
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(odd, model).collect())
    untaught = quality_classifier.train(docs.limit(0), labels)
    assert {r.score for r in quality_classifier.score(odd, untaught).collect()} == {0.5}


def test_main_text_of_pages(spark):
    # Pages made up for the test: the second host marks its article by no element.
    page = (
        '<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header><div class="cookie-notice">We use '
        "cookies</div><main><h1>Tea &amp; more</h1><p>One<br>two <a href=x>link</a></p><ul><li>a<li>b</ul><form>Search</form>"
        '<section id="comments"><p>I like it</p></section></main><footer>f</footer></body></html>'
    )
    plain = '<body><div class="x1">Always the same words</div><div class="x2"><p>{0} is first.<p>{0} is long and changes.</div></body>'
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", ""), (3, "http://a.example/2", "")]
    rows += [(10 + k, f"https://b.example/{k}", plain.format(name)) for k, name in enumerate(("Ash", "Oak", "Elm"))]
    found = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[1] == "Tea & more\nOne two link\na\nb" and found[2] == found[3] == ""
    assert found[11] == "Oak is first.\nOak is long and changes."


@pytest.mark.parametrize(
    "page",
    [
        '<body class="has-sidebar"><article class="comments-open"><h1>Tea</h1><p>Leaves.</p>{0}</article></body>',
        '<body class="no-sidebar"><div class="post"><p>Tea</p><p>Leaves.</p></div>{0}</body>',
        '<body><p>Site</p><div class="with-sidebar"><main><h1>Tea</h1><p>Leaves.</p></main>{0}</div></body>',
    ],
)
def test_names_of_the_layout_do_not_hide_the_article(page):
    # Pages made up for the test.
    page = page.format('<div class="sidebar"><p>Other pages</p></div><div id="comments"><p>I like it, and this is longer than the text.</p></div>')
    assert page_text.main_text(page) == "Tea\nLeaves."


# Page bodies made up for the test, with {0} for words that change from page to page, and the text expected of them.
LAYOUTS = [
    ('<article><header class="entry-header"><h1>{0} title</h1></header><p>{0}</p></article>', "{0} title\n{0}"),
    ('<article><h2 class="section-header">{0}</h2><p class="share-price">5 {0}</p><div class="notice-board">{0} b</div><p>Fixed</p></article>', "{0}\n5 {0}\n{0} b\nFixed"),
    ('<p>Our site</p><h1>{0} title</h1><div class="text">{0} one</div><div class="more">{0} two</div><p>All rights</p>', "{0} title\n{0} one\n{0} two"),
    ('<div><p>{0} before</p><ul>' + "<li>{0} item" * 30 + '</ul><p>{0} after</p></div><div class="comment-list">{0} said</div>', "{0} before\n" + "{0} item\n" * 30 + "{0} after"),
    ('<div class="widget"><h1>{0}</h1><p>{0} text</p></div><div class="site-footer">{0}</div>', "{0}\n{0} text\n{0}"),
]


def test_layouts_of_hosts(spark):
    rows = [(f"http://h{h}.example/{n}", f"<body>{body.format(n)}</body>") for h, (body, _) in enumerate(LAYOUTS) for n in ("ash", "oak", "elm")]
    expected = {f"http://h{h}.example/{n}": text.format(n) for h, (_, text) in enumerate(LAYOUTS) for n in ("ash", "oak", "elm")}
    # One page of many has a second section and a table; it must not lose them.
    host = "http://many.example/"
    for k in range(40):
        more = f"<h2>Second {k}</h2><table><tr><td>{k}<td>cell</table><p>End {k}</p>" if k == 33 else ""
        rows.append((f"{host}{k}", f"<body><nav>Menu</nav><p>Site</p><div><h1>T{k}</h1><p>P{k}</p></div><div>{more}</div></body>"))
        expected[f"{host}{k}"] = f"T{k}\nP{k}" + (f"\nSecond {k}\n{k}\ncell\nEnd {k}" if more else "")
    pages = spark.createDataFrame([(k, *row, "x") for k, row in enumerate(rows)], "page_id int, url string, html string, wrapper string")
    found = {r.url: r.text for r in page_text.extract_pages(pages.repartition(4)).collect()}
    assert found == expected
    assert page_text.extract_pages(pages.limit(0)).count() == 0
