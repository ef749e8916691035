"""Language prediction on held-out rows, and page text on small made-up pages."""

import time

import pytest
from pyspark.sql import functions as F

from hexscore.llm import queries
from hexscore.llm.html_text import extract_text, main_text
from hexscore.llm.language_id import last_hashes, train, up_to, with_language

PARAGRAPH = "This is a long paragraph of the article and it has more than ten words in it."


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    wanted = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = queries.document_languages(spark, folder).where("held_out").join(wanted, "doc_id")
    right, n, rejected = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.sum(F.col("rejected").cast("int"))).first()
    assert n > 3000 and right > 0.99 and rejected < 0.005 * n


def test_texts_without_language(spark, odd_docs, no_docs):
    rows = [(f"the cat and the dog {i}", "en") for i in range(60)] + [(f"der hund und die katze {i}", "de") for i in range(60)] + [(None, "en"), ("x", None)]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([(1, None), (2, "12 % 7"), (3, "the dog"), (4, "und die katze"), (5, "")], "doc_id long, text string")
    got = {r.row.doc_id: r for r in with_language(docs, model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["und", "und", "en", "de", "und"]
    assert got[1].rejected and got[1].score == 0 and all(0 <= r.score <= 1 for r in got.values())
    assert with_language(odd_docs, model).count() == odd_docs.count() and with_language(no_docs, model).count() == 0
    unlearned = train(no_docs)
    assert with_language(docs, unlearned).where("rejected AND lang_pred = 'und'").count() == 5


def test_rare_languages_are_learned(spark):
    rows = [(f"the cat and the dog {i}", "en") for i in range(30_000)] + [("the same text", "en")] * 30_000 + [(f"der hund und die katze {i}", "de") for i in range(8)]
    labelled = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    chosen = up_to(hashed, last_hashes(hashed, 300)).distinct()
    assert {r.lang: r["count"] for r in chosen.groupBy("lang").count().collect()} == {"en": 300, "de": 8}
    docs = spark.createDataFrame([("the dog",), ("und die katze",)], "text string")
    assert {r.text: r.lang_pred for r in with_language(docs, train(labelled, sample=300)).collect()} == {"the dog": "en", "und die katze": "de"}


@pytest.mark.parametrize(("html", "text"), [
    (None, ""),
    ("", ""),
    ("just words", ""),
    (f"<nav><a href=x>Home</a></nav><div class='ad'>Buy the best of all.</div><article><h1>Title</h1><p>{PARAGRAPH}</article><footer>The end</footer>", f"Title\n{PARAGRAPH}"),
    (f"<body><header>Site</header><p>A &amp; B&nbsp; of\n\n<b>it</b></p><p>{PARAGRAPH}<p>Short.<script>if (a<b) '</p>'</script></body>", f"A & B of it\n{PARAGRAPH}\nShort."),
    (f"<article><p>{PARAGRAPH}</p><div class=comments><p>{PARAGRAPH}</p></div><p>Last</p></article><p>{PARAGRAPH}</p>", f"{PARAGRAPH}\nLast"),
    (f"<div><p>{PARAGRAPH}</p><ul><li><a href=1>More news</a><li><a href=2>Other news</a></ul></div><!-- <p>no</p> --><form>Name <input></form>", PARAGRAPH),
    ("<article><p>Be.</p></article><p a='unclosed", "Be."),
    (f"<div class='layout has-sidebar'><div><p>{PARAGRAPH}</p></div></div>", PARAGRAPH),
    (f"<form id=f><p>{PARAGRAPH}</p><div class=search>Find</div></form>", PARAGRAPH),
    (f"<form><div class=widget><article><h1>Title</h1><div class=share>Tell all</div><p>{PARAGRAPH}</p></article></div><nav>Home</nav></form>", f"Title\n{PARAGRAPH}"),
    (f"<p>{PARAGRAPH}</p><div class=header><article><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></article></div>", f"{PARAGRAPH}\n{PARAGRAPH}"),
    (f"<div class=sidebar><main><h1>Title</h1><div class=widget><article>{PARAGRAPH}</article></div></main></div>", f"Title\n{PARAGRAPH}"),
    (f"<article>{PARAGRAPH}<div class=comments><article>{PARAGRAPH * 3}</article></div></article>", PARAGRAPH),
    (f"<article><h1>Title</h1></article><div class=comments><article>{PARAGRAPH}</article></div>", "Title"),
    (f"<p>{PARAGRAPH}</p><aside><article>{PARAGRAPH * 3}</article></aside><div class=cookie-notice>{PARAGRAPH * 3}</div>", PARAGRAPH),
    (f"<svg-icon name=x></svg-icon><video-js></video-js><article>{PARAGRAPH}</article><svg><text>no</text></svg>", PARAGRAPH),
    (f"<button-group><article>{PARAGRAPH}</article></button-group>", PARAGRAPH),
    (f"<svg viewBox='0 0 1 1' /><article><p>{PARAGRAPH}</p><svg\n><title>no</title></svg >Last</article>", f"{PARAGRAPH}\nLast"),
    (f"<article><video src=x><p>{PARAGRAPH}</p><script src='x'/>no</script><button title='a>b'>no</button></article>", PARAGRAPH),
    (f"<article><h1><a href=1>Title</a></h1><p><a href=2>Author</a></p><p>{PARAGRAPH}</p><ul><li><a href=3>The source</a> of it</ul></article>", f"Title\nAuthor\n{PARAGRAPH}\nThe source of it"),
    (f"<article><h2><a href=1>Title</a></h2><ul><li><a href=2>One</a><li><a href=3>Two</a><li><a href=4>Three</a></ul><p><a href=5>{PARAGRAPH}</a></p></article>", f"Title\n{PARAGRAPH}"),
    ("<h1>Cake</h1><p>Mix it.</p><p>Bake it.</p>", "Cake\nMix it.\nBake it."),
    ("<ul><li><a href=1>Home</a><li><a href=2>Shop</a></ul><h1>Cake</h1><p>Mix it.</p><div>Imprint</div>", "Cake\nMix it."),
    (f"<article><div class='header'><h1>Title</h1></div><p>{PARAGRAPH}</p></article>", f"Title\n{PARAGRAPH}"),
    (f"<article><p>{PARAGRAPH}</p><ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a></ul></article>", f"{PARAGRAPH}\nOne\nTwo\nThree"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("text", [  # made-up paragraphs
    "Вчера вечером старый мост через реку закрыли, потому что вода поднялась почти до самых перил.",
    "A ponte antiga foi fechada ontem à noite, porque a água subiu quase até ao topo dos pilares.",
    "De oude brug werd gisteravond gesloten, omdat het water bijna tot aan de leuning was gestegen.",
    "Stary most zamknięto wczoraj wieczorem, ponieważ woda podniosła się prawie do samej poręczy.",
    "昨天晚上，因为河水几乎涨到了栏杆，人们关闭了这座古老的桥。",
])
def test_text_of_any_language(text):
    menu = "<ul><li><a href=1>A</a><li><a href=2>B</a></ul>"
    assert main_text(f"<div>{menu}<div><p>{text}</p><p>{text}</p></div>{menu}</div>") == f"{text}\n{text}"


def test_many_short_blocks_take_little_time():
    seconds = time.process_time()
    assert main_text("<div>Word</div>" * 40_000) == ""
    assert main_text("<article>" + "<div>Word</div>" * 40_000) == "\n".join(["Word"] * 40_000)
    assert time.process_time() - seconds < 8


def test_every_page_keeps_its_row(spark):
    pages = spark.createDataFrame([(1, "u", None, "t"), (1, "u", f"<p>{PARAGRAPH}", "t")], "page_id long, url string, html string, text string")
    assert sorted((r.row.page_id, r.row.text, r.text) for r in extract_text(pages).collect()) == [(1, "t", ""), (1, "t", PARAGRAPH)]
