"""The text jobs over a folder of tables, one function per job.

Each takes the session and the folder that holds ``documents``, ``pages`` and
``benchmark`` as ``<name>.parquet``, and covers the whole table.
"""

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackyard.llm.filter_audit import filter_interactions
from trackyard.llm.languages import detect_languages, learn
from trackyard.llm.licences import licence_scan
from trackyard.llm.line_chunks import without_repeated_passages
from trackyard.llm.packing import pack
from trackyard.llm.personal_data import personal_data
from trackyard.llm.quality_rules import BASE, WELL_FORMED, rule_ledger
from trackyard.llm.secret_ledger import secrets
from trackyard.llm.set_sketch import near_duplicates
from trackyard.llm.site_style import main_texts
from trackyard.llm.spelling import spelling_variants
from trackyard.llm.storage import saved, shared_folder
from trackyard.llm.templates import benchmark_leaks
from trackyard.llm.tokens import token_pieces

SEQUENCE_TOKENS = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """Tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: numbers by kind, and all places as text."""
    found = personal_data(table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = _written(F.filter("spans", lambda span: span["kind"] != "term"))
    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(base, 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
        count("term"),
    )


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifier tags in every document."""
    return licence_scan(table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule ledger of every document with the verdict of the default policy."""
    ledger = rule_ledger(table(spark, folder, "documents"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = [(~BASE.keeps()).alias("base_failed"), (BASE.keeps() & WELL_FORMED.keeps()).alias("kept")]
    return ledger.select(*counts, *verdicts, *[name for name in ledger.columns if name not in counts])


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model never saw.
    """
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn(documents.where(~held_out))
    found = detect_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line passages that stay in another one."""
    return without_repeated_passages(table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer_path(), SEQUENCE_TOKENS)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(saved(narrow, "pieces"), SEQUENCE_TOKENS)


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other values."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, through a new ledger: numbers by kind, and all places as text."""
    ledger = f"{shared_folder(spark)}/llm/secret-ledger-{uuid.uuid4().hex}"
    found = secrets(table(spark, folder, "documents"), ledger)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = _written(F.filter("spans", lambda span: span["kind"] != "key"))
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(base, 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
        count("key"),
    )


def group_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with the more frequent words that they are variants of."""
    return spelling_variants(table(spark, folder, "documents"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from every source, in every order."""
    return filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))
