"""What each text job finds in small texts. Addresses, numbers and notices here are made up for the tests."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from trackyard.llm.languages import SWITCH_PENALTY, best_path, detect_languages, learn
from trackyard.llm.licences import can_meet, licence_ids, postfix, scan
from trackyard.llm.line_chunks import without_repeated_passages
from trackyard.llm.packing import best_fit_decreasing, filled_sequences, lower_bound, pack
from trackyard.llm.personal_data import entity_spans, personal_data, sanitised
from trackyard.llm.quality_rules import CIVIL, WELL_FORMED, ablation, rule_ledger
from trackyard.llm.queries import predict_languages, tokenizer_path
from trackyard.llm.site_style import main_text, main_texts
from trackyard.llm.templates import benchmark_leaks, template
from trackyard.llm.tokens import token_ids, token_pieces, word_ids


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def prose(seed, count=60):
    rng = np.random.default_rng(seed)
    return " ".join(f"{chr(97 + number % 26)}ord{number}" for number in rng.integers(0, 10**6, count))


def test_entity_patterns():
    text = "a@b.c.d@e.f 1.2.3.4 1.2.3.400 +1 (702) 555-0742."
    found = [(kind, text[start:end]) for start, kind, end in entity_spans(text)]
    assert found == [("email", "a@b.c.d"), ("ip", "1.2.3.4"), ("phone", "+1 (702) 555-0742")]
    assert [kind for _, kind, _ in entity_spans("card 4111 1111 1111 1111, not 4111-1111-1111-1112")] == ["card"]


def test_a_term_that_always_stands_beside_an_entity_is_removed(spark):
    rows = [f"{prose(n)} Zorblax writes from z.b@mail.example {prose(n + 500)}" for n in range(6)]
    rows += [f"Zorblax alone {prose(99)}"] + [f"{prose(n)} writes from somewhere" for n in range(1000, 1060)]
    found = {row["doc_id"]: row for row in personal_data(documents(spark, rows)).collect()}
    for own in range(6):
        text = sanitised(rows[own], found[own]["spans"], found[own]["disclosures"])
        assert "z.b@" not in text and "<email>" in text and "Zorblax" not in text and "writes from" in text
    assert "Zorblax" not in sanitised(rows[6], found[6]["spans"], found[6]["disclosures"])
    assert all(not found[own]["spans"] for own in range(7, len(rows)))


@pytest.mark.parametrize(
    "expression,order,accepted",
    [
        ("MIT", ["MIT"], True),
        ("MIT OR GPL-2.0 AND X11", ["MIT", "GPL-2.0", "X11", "AND", "OR"], True),
        ("(MIT OR GPL-2.0) AND X11", ["MIT", "GPL-2.0", "OR", "X11", "AND"], False),
        ("GPL-2.0 WITH Classpath-exception-2.0 or mit", ["GPL-2.0", "Classpath-exception-2.0", "WITH", "mit", "OR"], True),
        ("MIT AND", None, None),
        ("(MIT", None, None),
    ],
)
def test_licence_expressions(expression, order, accepted):
    parsed = postfix(expression)
    assert parsed == order
    if parsed:
        assert can_meet(parsed, lambda name: name.lower() == "mit") is accepted
        assert "Classpath-exception-2.0" not in licence_ids(parsed)


def test_licence_places():
    found = scan("MIT license. The Apache   License!\nSPDX-License-Identifier: MIT OR Apache-2.0")
    assert [place for place in found["places"]] == [(0, "mit license"), (3, "apache license"), (5, "spdx license identifier")]
    assert found["expressions"] == [("MIT OR Apache-2.0", ["MIT", "Apache-2.0", "OR"])]


def test_policies_and_ablation(spark):
    ledger = rule_ledger(documents(spark, [prose(1), "short", "same words " * 40, "$$ ## " * 30, prose(2) + " idiot moron"]))
    verdicts = ledger.select("doc_id", WELL_FORMED.keeps().alias("a"), CIVIL.keeps().alias("b")).collect()
    assert [(row["a"], row["b"]) for row in sorted(verdicts)] == [(True, True), (False, False), (False, False), (False, False), (True, False)]
    effect = {row["rule"]: row for row in ablation(ledger, CIVIL).collect()}
    assert effect["abusive"]["n_only"] == 1 and effect["abusive"]["n_kept_without"] == 2
    assert effect["too_few_words"]["n_failed"] == 1


def test_held_out_accuracy(spark, data_root):
    truth = {row["doc_id"]: row["lang"] for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    found = [row for row in predict_languages(spark, f"{data_root}/sf0.001").collect() if row["held_out"]]
    assert np.mean([row["lang_pred"] == truth[row["doc_id"]] for row in found]) > 0.95


def test_mixed_text_and_scripts(spark):
    rows = [(n, t, lang) for n, (t, lang) in enumerate([("the cat sat on the mat", "en"), ("кот сидел на ковре", "ru"), ("le chat dort sur le lit", "fr")] * 4)]
    model = learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = detect_languages(documents(spark, ["кот сидел " * 5 + "the cat sat on the mat " * 5, "123 !", None]), model).collect()
    assert [span["lang"] for span in found[0]["spans"]] == ["ru", "en"]
    assert [(row["lang"], row["score"]) for row in found[1:]] == [("und", 0.0), ("und", 0.0)]


def test_best_path_equals_full_search():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.normal(0, 12, (rng.integers(1, 9), 3))
        paths = np.array(np.meshgrid(*[range(3)] * len(scores))).reshape(len(scores), -1).T
        values = scores[np.arange(len(scores)), paths].sum(axis=1) - SWITCH_PENALTY * (paths[:, 1:] != paths[:, :-1]).sum(axis=1)
        path = best_path(scores)
        own = scores[np.arange(len(scores)), path].sum() - SWITCH_PENALTY * (path[1:] != path[:-1]).sum()
        assert own == pytest.approx(values.max())


def test_shared_passages_stay_once(spark):
    lines = [prose(n, 25) for n in range(24)]
    passage, long_line = "\n".join(lines), prose(77, 60)
    texts = [f"{prose(n + 100)}\n{passage}\n{prose(n + 200)}\n{long_line}\nshort end" for n in range(5)] + [prose(5)]
    found = {row["doc_id"]: row for row in without_repeated_passages(documents(spark, texts)).collect()}
    assert found[0]["text"] == texts[0] and found[5]["text"] == texts[5]
    for own in range(1, 5):
        left = found[own]["text"].split("\n")
        assert long_line not in left and "short end" in left and prose(own + 100) in left
        assert sum(line in left for line in lines) <= len(lines) / 3


@pytest.mark.parametrize("sizes", [(41, 43), (12,) * 5, (30, 0, 30), (15, 10, 60, 3, 60)])
def test_passages_of_short_lines_go_as_a_whole(spark, sizes):
    passage = [prose(n, size) for n, size in enumerate(sizes)]
    around = [([prose(100 + n, 15), "same line"], ["same end", prose(200 + n, 15)]) for n in range(12)]
    texts = ["\n".join([*(before[:1]), *passage, *(after[1:])]) for before, after in around]
    texts += ["\n".join(before + after) for before, after in around]
    found = {row["doc_id"]: row for row in without_repeated_passages(documents(spark, texts)).collect()}
    assert found[0]["text"] == texts[0]
    for own in range(1, 12):
        assert found[own]["text"] == f"{around[own][0][0]}\n{around[own][1][1]}" and found[own]["n_removed"] == len(sizes)
    assert all(found[own]["text"] == texts[own] for own in range(12, 24))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=40))
def test_packing_is_sound(lengths):
    lengths = np.array(lengths, np.int64)
    numbers, offsets = best_fit_decreasing(lengths, 64)
    for number in set(numbers.tolist()):
        own = sorted(zip(offsets[numbers == number], lengths[numbers == number], strict=True))
        assert [start for start, _ in own] == np.cumsum([0, *(length for _, length in own)]).tolist()[:-1]
        assert sum(length for _, length in own) <= 64
    assert lower_bound(lengths, 64) <= len(set(numbers.tolist()))


def test_groups_exchange_documents(spark):
    lengths = [int(length) for length in np.random.default_rng(2).integers(1, 60, 3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    packed = pack(pieces, capacity=100, group_tokens=9000).collect()
    assert sorted(row["length"] for row in packed) == sorted(lengths)
    assert len({row["sequence_id"] for row in packed}) <= 1.01 * lower_bound(np.array(lengths), 100)


@settings(max_examples=150, deadline=None)
@given(st.text())
def test_token_ids_equal_the_tokenizer(text):
    text = text.encode("utf-8", "ignore").decode()
    whole = Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids if len(text) > 3 else None
    if whole is not None:
        assert np.frombuffer(token_ids(text, word_ids(tokenizer_path())), "<u4").tolist() == [*whole, 1]


def test_sequences_hold_all_tokens(spark):
    texts = [prose(n, 30 * n) for n in range(12)]
    sequences = filled_sequences(pack(token_pieces(documents(spark, texts), tokenizer_path(), 512), 512)).collect()
    ids = sum(len(token_ids(text, word_ids(tokenizer_path()))) for text in texts)
    assert sum(len(row["ids"]) for row in sequences) == ids and all(len(row["ids"]) <= 4 * 512 for row in sequences)


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="x"><header><h1>Site</h1></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><article><header><h1>A &amp; B</h1></header>
    <p>One <b>two</b>
    three<br>four<p>Five&nbsp;<script>var a="</p>";</script>six</p><form><input value="x">Send</form>
    <div class="ad-box">Buy</div><ul><li>x<li>y</ul></article><section id="comments"><article><p>First!</p></article></section>
    <footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == "A & B\nOne two three four\nFive six\nx\ny"


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><article><p>Long enough text</p></article></body>",
        "<body class='sidebar'><p>Long enough text</p></body>",
        "<div class='content no-comments'><p>Long enough text</p></div><div class='comments'><p>First!</p></div>",
        "<div class='page-sidebar'><article><p>Long enough text</p></article><div id='comments'><article>First!</article></div></div>",
        "<div class='banner'><main><p>Long enough text</p></main></div><div class='ad-box'>Buy</div>",
        "<article><p>Long enough text</p></article><div class='comments-area'><article>A comment longer than the text</article></div>",
    ],
)
def test_names_of_wrappers_do_not_empty_a_page(page):
    assert main_text(page) == "Long enough text"


def test_repeated_branches_of_a_site_are_layout(spark):
    html = [f"<body><div class='top'><p>Same words on each page</p></div><div class='text'><p>{prose(n)}</p></div></body>" for n in range(20)]
    pages = spark.createDataFrame([(n, f"https://www.a.example/{n}", text) for n, text in enumerate(html)], "page_id long, url string, html string")
    assert {row["page_id"]: row["text"] for row in main_texts(pages).collect()} == {n: prose(n) for n in range(20)}


def test_repeated_branches_of_marked_articles_are_layout(spark):
    html = [f"<article><p>{prose(n)}</p><div class='about'><p>Same words on each page</p></div></article>" for n in range(20)]
    pages = spark.createDataFrame([(n, "https://a.example/", text) for n, text in enumerate(html)], "page_id long, url string, html string")
    assert {row["page_id"]: row["text"] for row in main_texts(pages).collect()} == {n: prose(n) for n in range(20)}


@pytest.mark.parametrize("n_copies,n_others", [(8, 0), (80, 20)])
def test_copied_pages_keep_their_text(spark, n_copies, n_others):
    texts = [prose(0)] * n_copies + [prose(n + 1) for n in range(n_others)]
    rows = [(n, "https://a.example/", f"<body><div class='text'><p>{text}</p></div></body>") for n, text in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {row["page_id"]: row["text"] for row in main_texts(pages).collect()} == dict(enumerate(texts))


def test_reparameterised_questions(spark):
    question = "A train leaves the old town with Maria at 12 km per hour and Maria walks 5 km to the river before 12 bells"
    changed = question.replace("Maria", "Jonas").replace("12", "40").replace("5 km", "7 km").replace("km", "miles")
    mixed = question.replace("with Maria", "with Jonas").replace("at 12", "at 99")
    texts = [f"{prose(1)}. {question}. {prose(2)}", f"{prose(3)}. {changed}.", prose(4), f"{prose(5)}. {mixed}."]
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, prose(9, 30))], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["changed"] for row in benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 7): False, (1, 7): True}
    assert template("He met Anna at 3 km.")[0] == ["he", "met", "<name>", "at", "<number>", "<unit>"]


def test_edited_short_and_dense_questions(spark):
    bells = "A train leaves the old town at 12 sharp and then it slowly crosses the wide river before 12 bells ring over the quiet harbour"
    sums = "Add 3 apples to the red basket on the table and then take 5 pears out of the blue box near the door"
    dense = "Is 3 4 5 or 6 7 8 or 9 10 11 larger"
    questions = [bells, sums, dense, "Who wrote Hamlet?"]
    leaks = [bells.replace("at 12", "at 13"), sums.replace("3", "4").replace("5", "4"), dense, "Who wrote Hamlet?"]
    texts = [f"{prose(n)}. {leak} {prose(n + 50)}" for n, leak in enumerate(leaks)] + [f"{prose(9)}. Who wrote Faust?"]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["changed"] for row in benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0): True, (1, 1): True, (2, 2): False, (3, 3): False}
