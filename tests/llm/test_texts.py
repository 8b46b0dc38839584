"""Operators on single texts: exact round trips, held-out accuracy and
made-up rows with known answers."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quibble.llm.chunked_bpe import decode_tokens, encode_texts
from quibble.llm.importance import importance_sample
from quibble.llm.jobs import document_languages, tokenizer_path
from quibble.llm.language_mix import identify_languages, learn_languages
from quibble.llm.spaced_seeds import benchmark_overlaps
from quibble.llm.surrogates import assign_surrogates, replace_personal_data
from quibble.llm.tag_paths import extract_main_text, main_text
from quibble.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    parts = ["a", "é", "'", "s", "'ll", " ", "  ", "\n", "\t", ".", "<|endoftext|>", "<|", "1", "。", "漢", "é", "\xa0",
             "\x1c", "\x85", "Σ", "İ", "😀", "the ", "word, "]
    made = ["".join(rng.choice(parts) for _ in range(rng.choice([0, 3, 40, 3000]))) for _ in range(200)]
    return [*made, None, "", "x" * 30_000, "漢字" * 10_000, " " * 20_000, "a b" * 10_000, made[5], made[5]]


def test_tokens_equal_the_library(spark, odd_texts):
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(odd_texts)], "doc_id long, text string, decoded int")
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in decode_tokens(encode_texts(docs, path), path).collect()}
    assert len(got) == len(odd_texts)
    for k, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[k].token_ids == ids and got[k].decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs, path, exact_col="decoded").where("not decoded").isEmpty()
    words = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(words)
    for row in count_tokens(docs, words).collect():
        text = odd_texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False)))
    assert count_tokens(docs.limit(0), words).collect() == encode_texts(docs.limit(0), path).collect() == []


def test_held_out_documents_get_their_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(labels, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_mixed_texts_and_texts_without_language(spark):
    english, german = "the weather is good and the house was old ", "das wetter ist schön und der hund schläft nicht "
    known = spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), ("x", None), (None, "en")], "text string, lang string")
    models = learn_languages(known)
    rows = [(1, english * 9 + german * 3), (2, "1 + 2 = 3"), (3, None), (4, ""), (5, german.upper()), (5, german.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.lang_pred, [x.lang for x in r.languages]) for r in identify_languages(docs, models).collect()]
    german_row = (5, "de", ["de"])
    assert sorted(got) == [(1, "en", ["en", "de"]), (2, "und", []), (3, "und", []), (4, "und", []), german_row, german_row]
    without = identify_languages(docs, learn_languages(known.limit(0))).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in without] == ["und"]


def test_personal_data_gets_consistent_surrogates(spark):
    # Names, addresses and numbers invented for this test.
    texts = [
        "Write to ann.lee@mail.example or ANN.LEE@MAIL.EXAMPLE, or call +1 (017) 555-7713.",
        "Mr. John Smith met Mrs. Anna Smith. Later Mr. Smith paid with 4845 1681 1440 7329 and 4845168114407329.",
        "ann.lee@mail.example from 97.51.17.173, key 04dbebab91ab85687d33eeaaf9ac699e1188f962; Госпожа Иванова",
        "Nothing to hide in 3 words, or 12.5 %.",
        None,
        "",
    ]
    docs = spark.createDataFrame([(k, t, "a") for k, t in enumerate([*texts, texts[0]])], "doc_id long, text string, kind string")
    got = {r.doc_id: r.text for r in replace_personal_data(docs, "secret").collect()}
    assert [got[k] for k in (3, 4, 5)] == texts[3:]
    assert got[0] == got[6]
    mail = got[0].split()[2]
    assert mail != "ann.lee@mail.example" and mail.upper() + "," in got[0] and got[2].startswith(mail)
    assert got[0][got[0].index("+") :][:4] == "+1 (" and "555-7713" not in got[0]
    names = got[1].replace(".", "").split()
    assert names[2] == names[6] == names[9] != "Smith" and names[1] != "John"
    assert "".join(names[12:16]) == names[17] != "4845168114407329"
    assert "97.51.17.173" not in got[2] and "04dbebab" not in got[2] and "Иванова" not in got[2]
    assert "а" <= got[2].split()[-1][-1] <= "я"
    other = {r.doc_id: r.text for r in replace_personal_data(docs, "another").collect()}
    assert other[0] != got[0]


def test_names_are_replaced_in_later_mentions(spark):
    # Names, addresses and account numbers invented for this test.
    texts = [
        "Mr. John Smith called. Smith was angry, and John left. SMITH's car stayed; Smithson's did, too.",
        "Dr. Anna Weber and Prof. Karl Braun met Frau von Weber and Frau Dr. Ida van der Berg.",
        "Pay to DE89 3704 0044 0532 0130 00 or GB29NWBK60161331926819 from 2001:db8::8a2e:370:7334 or fe80::1.",
        "Use std::dec at 10:30:45, see AB12 and Smith.",
    ]
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, _text_key int, _names int")
    result = replace_personal_data(docs, "secret")
    got = [r.text for r in result.orderBy("doc_id").collect()]
    assert result.columns == docs.columns and result.select("_text_key", "_names").distinct().count() == 1
    words = got[0].replace(".", "").replace("'", " ").split()
    given, family = words[1:3]
    assert (given, family) != ("John", "Smith") and words[4] == family and words[8] == given
    assert words[10] == family.upper() and "Smithson's did" in got[0]
    words = got[1].replace(".", "").split()
    assert not {"Anna", "Weber", "Karl", "Braun", "Ida", "Berg"} & set(words)
    assert words[2] == words[10] and words[8:10] == ["Frau", "von"] and words[-3:-1] == ["van", "der"]
    for secret in ("3704 0044", "60161331926819", "2001:db8", "fe80::1"):
        assert secret not in got[2]
    assert got[2].startswith("Pay to DE") and " or GB" in got[2] and "NWBK" in got[2]
    assert got[3] == texts[3]


@pytest.mark.parametrize("n_numbers", [6_000, 10_000])
def test_surrogates_never_run_out(spark, n_numbers):
    # Names and numbers made up for this test.
    names = [("given-greek-f", f"name{k}") for k in range(4_000)]
    numbers = [("number", str(10_000 + k)) for k in range(n_numbers)] + [("number", "4930123456")]
    values = spark.createDataFrame([*names, *numbers], "kind string, value string")
    got = assign_surrogates(values, "secret").collect()
    assert {(r.kind, r.value) for r in got} == {*names, *numbers} and len(got) == len(names) + len(numbers)
    assert len({(r.kind, r.surrogate.lower()) for r in got}) == len(got)
    assert all(r.surrogate != r.value for r in got)
    of_numbers = [r for r in got if r.kind == "number"]
    assert all(len(r.surrogate) == len(r.value) and r.surrogate[0] == r.value[0] for r in of_numbers)
    real = {value for _, value in numbers}
    assert sum(r.surrogate not in real for r in of_numbers) == 10_000 - n_numbers + 1


def test_national_phone_numbers_are_replaced(spark):
    # Numbers made up for this test.
    phones = ["555-123-4567", "1-800-555-0199", "555.123.4567", "555 123-4567", "020 7946 0958", "01632 960 001",
              "07700 900123", "030/1234567", "01 23 45 67 89", "040 123 45 67", "612 34 56 78"]
    others = ["2024-01-15", "15-01-2024", "01.02.2024", "01/02/2024 10:30", "2024-01-15 10:30:45", "3.14.159", "v2.10.300",
              "123 456 789", "1 234 567 890", "1,234,567", "12 345", "1990-2020", "0.12345678", "100 200 300"]
    docs = spark.createDataFrame([(k, f"Take {x}, please.") for k, x in enumerate(phones + others)], "doc_id long, text string")
    got = [r.text for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    shape = lambda text: "".join("0" if x.isdigit() else x for x in text)
    for phone, text in zip(phones, got):
        assert phone not in text and shape(text) == shape(f"Take {phone}, please.")
        assert sum(a != b for a, b in zip(text, f"Take {phone}, please.")) > 3
    assert got[len(phones) :] == [f"Take {x}, please." for x in others]


def test_overlaps_tolerate_changed_words(spark):
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = {k: words(n) for k, n in enumerate([14, 30, 50])}
    leaked = []
    for item in items.values():
        copy = list(item)
        copy[len(copy) // 3] = copy[2 * len(copy) // 3] = "changed"
        leaked.append(" ".join([*words(40), *copy, *words(40)]).replace(" ", ", ", 20).upper())
    half_phrase = " ".join([*words(60), *items[1][:11], *words(60)])
    rows = [*enumerate(leaked), (3, half_phrase), (4, " ".join(words(500))), (5, None), (6, ""), (None, leaked[0]), (0, leaked[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = [(k, " ".join(item)) for k, item in items.items()] + [(7, None), (8, "too short"), (0, " ".join(items[0]))]
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    got = benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.item_id) for r in got) == [
        (False, 0, 0), (True, 0, 0), (True, 1, 1), (True, 2, 2)]
    assert benchmark_overlaps(docs.limit(0), benchmark).collect() == []


def test_importance_sample_prefers_the_target(spark):
    good = [(k, "a clear and useful sentence " * 5) for k in range(50)]
    poor = [(50 + k, "buy cheap pills now " * 5) for k in range(50)]
    docs = spark.createDataFrame([*good, *poor, (100, None), (101, "")], "doc_id long, text string")
    got = importance_sample(docs, docs.where("doc_id < 20"), share=0.4).collect()
    chosen = {r.doc_id for r in got if r.selected}
    assert len(got) == 102 and len(chosen) == 41
    assert len([k for k in chosen if k < 50]) >= 39
    assert importance_sample(docs.limit(0), docs).collect() == []


def test_main_text_of_a_page(spark):
    # A page made up for this test.
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header>
    <div id="cookie-notice">We use cookies, please accept them all.</div><div class="sidebar"><p>Popular</p></div>
    <div class="post-content"><h2>Title here</h2><p>First &lt;para&gt; with <b>bold</b>text, a 1 < 2 claim, and more.
    <p>Second one, with a<br>break &amp; an end.<ul><li>One<li>Two</ul><script>var x = "<p>";</script></div>
    <div class="comments"><p>I think, therefore, that this is a long comment, isn't it?</p></div><footer>bye</footer></body>"""
    expected = "Title here\nFirst <para> with boldtext, a 1 < 2 claim, and more.\nSecond one, with a break & an end.\nOne\nTwo"
    assert main_text(page) == expected
    pages = spark.createDataFrame([(1, page, 5), (2, None, 5), (3, "", 5), (3, "plain", 5)], "page_id long, html string, text int")
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    assert got == [(1, expected), (2, ""), (3, ""), (3, "plain")]


@pytest.mark.parametrize("wrapper", ["content has-sidebar", "post no-comments"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_layout_names_leave_the_article_in(wrapper, tag):
    # A page made up for this test.
    story = ["The first part of the story, which is long enough, ends here.", "The second part, as long as the first, ends here."]
    page = f"""<body><nav>Home</nav><div class="{wrapper}"><{tag}><h1>Title</h1><p>{story[0]}</p><p>{story[1]}</p></{tag}>
    <div class="sidebar"><p>Popular</p></div><div class="comments"><article class="comment"><p>Nice, thanks.</p></article></div>
    </div><p>Imprint</p></body>"""
    assert main_text(page) == "\n".join(["Title", *story])


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_heading_and_lead_beside_a_long_body_stay(tag):
    # A page made up for this test.
    body = [f"Part {k} of the body goes on for a while, and then, after some more words, it ends." for k in range(20)]
    inner = "".join(f"<p>{x}</p>" for x in body)
    note = "A short section, which follows, ends it."
    page = f"""<body><ul><li>Home<li>News<li>Sport<li>Money<li>Travel</ul><{tag}><h1>Title</h1><p>A lead, in short.</p>
    <div>{inner}</div><section><p>{note}</p></section></{tag}><ul><li>Terms<li>Imprint</ul></body>"""
    got = main_text(page).split("\n")
    assert got == ["Title", "A lead, in short.", *body, note]


STORY = ["The first part of the story, which is long enough, ends here.", "The second part, as long as the first, ends here."]


@pytest.mark.parametrize(
    "part, text",
    [
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<h2 id="search">Search</h2>', "Search"),
        ('<section id="related-work"><p>Others did it, too.</p></section>', "Others did it, too."),
        ('<pre><span class="hljs-comment"># set x</span></pre>', "# set x"),
        ('<p>Ask the <a class="search-link">index</a> for it.</p>', "Ask the index for it."),
        ('<div class="share-buttons"><a>Share</a></div>', None),
        ('<section class="related-posts"><p>Read this next, please.</p></section>', None),
        ('<p><a class="share-link">Share</a></p>', None),
        ('<form><label>Your mail</label><p>Get our news, every day.</p></form>', None),
    ],
)
@pytest.mark.parametrize("tag", ["article", "main"])
def test_names_inside_an_article(tag, part, text):
    # A page made up for this test.
    page = f"<body><nav>Home</nav><{tag}><h1>Title</h1><p>{STORY[0]}</p>{part}<p>{STORY[1]}</p></{tag}></body>"
    assert main_text(page).split("\n") == ["Title", STORY[0], *([text] if text else []), STORY[1]]


def test_page_inside_one_form():
    # A page made up for this test.
    story = f"<h1>Title</h1><p>{STORY[0]}</p><p>{STORY[1]}</p>"
    for inner in (f"<article>{story}</article>", f"<div>{story}</div>"):
        page = f'<body><form id="page"><ul><li><a>Home</a></li></ul>{inner}<label>Search</label></form></body>'
        assert main_text(page).split("\n")[-3:] == ["Title", *STORY]


def test_text_after_a_list_stays():
    # A page made up for this test.
    items = [f"Point {k}" for k in range(9)]
    listed = "".join(f"<li>{x}</li>" for x in items)
    links = "".join(f"<li><a>Link {k}</a></li>" for k in range(9))
    page = f"""<body><ul>{links}</ul><div><div><p>{STORY[0] * 9}</p><p>{STORY[1] * 9}</p></div><ul>{listed}</ul>
    <p>{STORY[1]}</p></div><ul>{links}</ul></body>"""
    assert main_text(page).split("\n") == [STORY[0] * 9, STORY[1] * 9, *items, STORY[1]]


def test_overlaps_of_short_copies_and_short_items(spark):
    item = [f"w{k}" for k in range(40)]
    other = [f"v{k}" for k in range(60)]
    texts = [[*other, *item[12:25], *other], [*other, "what", "is", "it", *other], [*other, "what", "is", "that", "it"], other]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "What is it?"), (3, "?")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_overlaps(docs, benchmark).collect()) == [(0, 1), (1, 2)]
