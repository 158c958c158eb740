"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables. Its result is written as Parquet and read back as the next
stage's documents. All stages but the last return the columns of documents.

A null or empty text, or one without words, fails the quality rules and goes in the
first stage; the later ones would keep it. Of equal texts the one with the smallest
id stays. Rows that share an id stay or go together, and a row without an id stays,
except that passages are taken out of each row by itself. Where rows of one id hold
different texts, near dedup keeps them all. An empty table passes
every stage as an empty one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackyard.llm.line_chunks import without_repeated_passages
from trackyard.llm.packing import pack
from trackyard.llm.quality_rules import WELL_FORMED, rule_ledger
from trackyard.llm.queries import SEQUENCE_TOKENS, table, tokenizer_path
from trackyard.llm.set_sketch import near_duplicates
from trackyard.llm.storage import saved
from trackyard.llm.templates import benchmark_leaks
from trackyard.llm.tokens import token_pieces


def only(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Documents whose id is, or with ``left_anti`` is not, in the first column of ``ids``."""
    wanted = ids.toDF("wanted_id").distinct()
    return docs.join(wanted, docs["doc_id"].cast("long") == wanted["wanted_id"], how)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the default quality policy."""
    return only(docs, rule_ledger(docs).where(~WELL_FORMED.keeps()).select("doc_id"), "left_anti")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated passages out. Documents that consist of nothing else go."""
    others = tuple(name for name in docs.columns if name != "text")
    cleaned = without_repeated_passages(docs, carry=others)
    changed = F.col("n_removed") > 0
    # Spark moves no filter below a column that depends on the partition. Moved, it would clean every text anew.
    placed = cleaned.withColumn("part", F.spark_partition_id())
    kept = placed.where((F.col("part") >= 0) & (~changed | (F.trim("text") != "")))
    values = {"text": F.col("text")}
    if "n_chars" in others:
        values["n_chars"] = F.when(changed, F.length("text").cast("long")).otherwise(F.col("carried.n_chars"))
    return kept.select(*[values.get(name, F.col("carried").getField(name)).alias(name) for name in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies. Ids that stand for several texts stay, so that none is lost."""
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
    copies = near_duplicates(docs).where("not kept").join(texts.where("low = high"), "doc_id", "left_semi")
    return only(docs, copies.select("doc_id"), "left_anti")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return only(docs, benchmark_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id"), "left_anti")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences: one row per piece with its place and its token ids."""
    pieces = saved(token_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS), "pieces")
    return pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("best-fit packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
