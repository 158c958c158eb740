"""Every text job and pipeline stage on nulls, empty and long texts, ties, repeated rows and clashing columns."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from trackyard.llm.fixity import audit, warc_records
from trackyard.llm.languages import detect_languages, learn
from trackyard.llm.licences import licence_scan, scan
from trackyard.llm.line_chunks import without_repeated_passages
from trackyard.llm.packing import pack
from trackyard.llm.personal_data import entity_spans, personal_data
from trackyard.llm.quality_rules import rule_ledger
from trackyard.llm.queries import tokenizer_path
from trackyard.llm.set_sketch import near_duplicates
from trackyard.llm.site_style import main_text, main_texts
from trackyard.llm.templates import benchmark_leaks
from trackyard.llm.tokens import token_ids, token_pieces, word_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{number}" for number in range(30_000))
PROSE = " ".join(f"plain{number}" for number in range(60))


def odd_documents(spark):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \n\t ", "en", None, None),
        (4, LONG, "en", "a", len(LONG)),
        (5, PROSE, None, "a", 1),
        (5, PROSE, None, "a", 1),
        (6, PROSE, "en", "b", 1),
        (7, "one", "en", "b", 3),
        (None, PROSE, "en", "b", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


JOBS = {
    "personal data": personal_data,
    "licences": licence_scan,
    "quality": rule_ledger,
    "languages": lambda docs: detect_languages(docs, learn(docs)),
    "passages": without_repeated_passages,
    "near duplicates": near_duplicates,
    "packing": lambda docs: pack(token_pieces(docs, tokenizer_path())),
    "leaks": lambda docs: benchmark_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
}
CLASHING = ("spans", "labels", "kept", "n_words", "score", "print", "component", "length", "piece", "node", "ids", "a", "b", "row", "class_id")


@pytest.mark.parametrize("job", JOBS)
def test_odd_rows_and_clashing_columns(spark, job):
    docs = odd_documents(spark)
    wide = docs.withColumns({name: F.lit("x") for name in CLASHING})
    plain, clashing = JOBS[job](docs), JOBS[job](wide)
    assert plain.columns == clashing.columns
    assert plain.count() == clashing.count() > 0


@pytest.mark.parametrize("job", JOBS)
def test_empty_table(spark, job):
    assert JOBS[job](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("job", ["personal data", "licences", "quality", "languages", "passages"])
def test_one_row_per_input_row(spark, job):
    ids = [row["doc_id"] for row in JOBS[job](odd_documents(spark)).collect()]
    assert sorted(ids, key=str) == sorted([1, 2, 3, 4, 5, 5, 6, 7, None], key=str)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, data_root, name, stage):
    folder = f"{data_root}/sf0.001"
    docs = odd_documents(spark).withColumns({column: F.lit("x") for column in CLASHING if column not in ("length", "piece", "ids")})
    result = stage(spark, docs, folder)
    if name != "best-fit packing":
        assert result.columns == docs.columns
    result.collect()
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "no address", ""), (3, "http://a.example/x", "<p>one<p>two &amp; three"), (3, "http://a.example/x", "text only"), (None, "x", "<")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("x"))
    texts = sorted(row["text"] for row in main_texts(pages).collect())
    assert texts == ["", "", "<", "one\ntwo & three", "text only"]
    assert main_texts(pages.limit(0)).count() == 0
    records = warc_records(pages)
    assert records.count() == 4
    assert audit(records, records).count() == 0
    assert audit(records.limit(0), records.limit(0)).count() == 0
    assert {row["damage"] for row in audit(records, records.limit(0)).collect()} == {"missing_in_second"}


@pytest.mark.parametrize("part", ["<a", "<!", "<!--", "</script", "0", "0.", "a@", '<a ">"', "<a '", "+1 "])
def test_a_megabyte_of_broken_text_takes_little_time(part):
    text = part * (1_000_000 // len(part))
    begun = time.process_time()
    for odd in (text, f"{text}>"):
        main_text(odd)
        entity_spans(odd)
        scan(odd)
    assert time.process_time() - begun < 6


def test_marks_of_the_tokenizer_in_a_text():
    whole = Tokenizer.from_file(tokenizer_path()).encode("hello <|endoftext|> world", add_special_tokens=False).ids
    assert np.frombuffer(token_ids("hello <|endoftext|> world", word_ids(tokenizer_path())), "<u4").tolist() == [*whole, 1]
