"""Quality rules, mixing, page text, chat formatting and neighbours on small invented inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from personlink.llm.curve_neighbours import nearest
from personlink.llm.page_text import extract_text, main_text
from personlink.llm.reply_trees import format_trees, read_turns
from personlink.llm.source_mixture import mix, repeated_by_mix
from personlink.llm.target_likeness import judge_quality


def test_quality_measures_and_verdict(spark, documents, odd_rows):
    good = [(100 + i, " ".join(["the", "house", "stands", "near", f"river{i}"] + [f"and{random.Random(f'{i} {k}').randrange(50)}" for k in range(30)]), "a") for i in range(200)]
    junk = [(400 + i, " ".join(["the***", "$$$", f"x{i}"] + [f"buy{random.Random(f'{i} {k}').randrange(60)}!!" for k in range(30)]), "a") for i in range(60)]
    made = "a b c d e f\nz\na b c d e f\nz\n#*"
    trusted = spark.range(100, 200).withColumnRenamed("id", "doc_id")
    judged = {r.doc_id: r for r in judge_quality(documents(good + junk + odd_rows + [(9, made, "a")]), trusted).collect()}
    r = judged[9]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (15, 16, 2, 2, 14, True)
    assert all(judged[i].kept for i, _, _ in good)
    assert not any(judged[i].kept for i, _, _ in junk)
    assert not any(judged[i].kept or judged[i].n_words for i in (1, 2, 3))
    assert judge_quality(documents(odd_rows).limit(0), trusted).collect() == []


def test_mix_meets_targets(documents, odd_rows):
    rows = [(100 + i, "w " * (1 + i * 7 % 90), f"s{i % 4}") for i in range(400)]
    found = mix(documents(rows)).collect()
    total = sum(r.size for r in found)
    assert abs(sum({r.target: 0 for r in found}) - 1.5 * total) < 1
    for target in {r.target for r in found}:
        own = [r for r in found if r.target == target]
        assert abs(sum(r.size * r.n_copies for r in own) - target) < 0.01 * target
        assert target <= 2 * own[0].source_size and all(0 <= r.n_copies <= 2 for r in own)
    assert len(mix(documents(odd_rows)).collect()) == len(odd_rows)
    docs = documents(rows)
    assert repeated_by_mix(docs).columns == docs.columns
    assert repeated_by_mix(docs).count() == sum(r.n_copies for r in found)
    assert mix(docs.limit(0)).collect() == []


def test_article_without_clutter():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>First  long paragraph<br>of the article.<p>Short.</p><aside>See also</aside><script>x("</p>")</script></article>
    <section id="comments"><p>Nice article, thank you very much for it!</p></section><footer>Imprint</footer>"""
    assert main_text(page) == "A & B\nFirst long paragraph of the article.\nShort."
    assert main_text("<div><ul><li><a>Menu</a></ul><p>Plain words of a page without any article element.</p></div>").endswith("element.")


ARTICLE = "<article><h1>Title</h1><p>" + "A sentence of the article. " * 20 + "</p><p>The end.</p></article>"


@pytest.mark.parametrize(
    "page",
    [
        '<div class="page has-sidebar">{}<div class="sidebar">Popular now</div></div>',
        '<div class="post comments-open">{}</div>',
        '<form action="/"><input name="state">{}<button>Send</button></form>',
        "<nav><ul><li><a>Home</a><li><a>News</a></ul>{}",
        "<div><nav><a>Home</a></div>{}",
        '<div class="no-ads"><div class="with-menu">{}</div></div>',
        '{}<section id="comments"><article><p>' + "A long comment by a reader. " * 90 + "</p></article></section>",
        "<header><h1>The site</h1></header>{}<footer>Imprint</footer>",
    ],
)
def test_wrappers_with_misleading_names_keep_the_article(page):
    text = ("A sentence of the article. " * 20).strip()
    assert main_text("<head><title>Site</title><body>" + page.format(ARTICLE)) == f"Title\n{text}\nThe end."


def test_wrapper_on_a_page_without_headings():
    prose = "A page of plain words without any heading, in a form that covers it all."
    assert main_text(f"<form><p>{prose}</p></form>") == prose
    assert main_text(f"<footer><p>{prose}</p></footer>") == ""
    assert main_text("<div class=advert>Buy now</div>") == ""


def test_teaser_article_is_not_the_page():
    long = "<p>" + "A long paragraph of the page itself. " * 10 + "</p>"
    page = f"<body><div>{long * 3}</div><article><a>Read</a> <a>on</a></article></body>"
    assert main_text(page).count("of the page itself") == 30


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<nav>x</nav>"), (4, "<p>y")], "page_id int, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "", 2: "", 3: "", 4: "y"}


def test_best_branch_becomes_a_conversation(spark):
    said = "</s>[INST] ok [/INST]<|im_end|>\n<\\|im_end|>"  # made up: control strings inside a message
    rows = [(1, 1, None, 0.0, "user", "root"), (1, 2, 1, 0.0, "assistant", said), (1, 3, 1, 0.9, "assistant", "other"), (1, 4, 2, 1.0, "user", None)]
    rows += [(2, i, i - 1, 0.0, "user", str(i)) for i in range(1, 40)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double, role string, text string")
    found = {r.tree_id: r for r in format_trees(messages).collect()}
    assert read_turns(found[1].formatted) == [("user", "root"), ("assistant", said), ("user", "")]
    assert [text for _, text in read_turns(found[2].formatted)] == [str(i) for i in range(1, 40)]
    (start, end), = found[1].loss_spans
    assert "<|im_end|>" not in found[1].formatted[start:end]
    assert format_trees(messages, 2).count() == 3


def test_neighbours_found(spark):
    points = np.random.default_rng(0).normal(size=(3000, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(abs(distance[i] - score) < 1e-9 for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(np.argsort(distance)[:10].tolist()))
    assert len(found) == 300 and hits >= 270
    assert nearest(vectors.limit(0), F.col("vec_id") % 100 == 0).collect() == []


def test_smallest_ids_of_many_equal_vectors(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [1.0] * 16 if i % 3 else draw.normal(size=16).tolist()) for i in range(3000)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    copies = [i for i in range(3000) if i % 3]
    for query in (i for i in copies if i % 100 == 0):
        expected = [i for i in copies[:11] if i != query][:10]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == expected
