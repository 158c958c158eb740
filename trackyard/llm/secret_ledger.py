"""Secrets in every version of every text, each text scanned once.

A history holds most texts many times: copied, moved, or unchanged from version
to version. So a text is known by its SHA-256 digest, and a ledger keeps what
each rule found in it. A scan looks up all digests, reads only texts that some
rule has not seen in its present version, and adds them to the ledger. The
findings are then joined to every path that holds the text. To change a rule,
raise its version: only that rule runs again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackyard.llm.spread import join_facts


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` count if ``group`` has ``least`` characters.

    If ``words`` are given, a text without any of them, in either case, cannot match.
    """

    kind: str
    version: int
    pattern: str
    least: int
    group: int = 0
    words: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        r"""(?ia:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        6,
        group=2,
        words=("passw", "secret", "token", "api"),
    ),
    Rule("access", 1, "AKIA[A-Z0-9]+", 20),
    Rule("hex", 1, "[0-9a-f]+", 24),
    Rule("key", 1, "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 1),
)
LEDGER = "blob binary, scanned array<string>, spans array<struct<kind: string, version: int, start: long, end: long>>"


def found_by(rule: Rule, text: str, small: str) -> Iterator[tuple[int, int]]:
    """Start and end of all secrets of a kind. ``small`` is the text in small letters."""
    if rule.words and not any(word in small for word in rule.words):
        return
    for match in re.finditer(rule.pattern, text):
        start, end = match.span(rule.group)
        if end - start >= rule.least:
            yield match.span()


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger in a folder; an empty one if nothing was scanned yet."""
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_unseen(blobs: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Run every rule over the texts it has not seen, and add the result to the ledger.

    Takes ``blob``, the digest, and ``text``. If the job fails, the ledger stays
    as it was.
    """
    kinds = {rule.name: rule for rule in rules}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value, due in zip(batch.column("text"), batch.column("due").to_pylist(), strict=True):
                text, spans = value.as_py(), []
                small = text.lower()
                for rule in map(kinds.__getitem__, due):
                    places = found_by(rule, text, small)
                    spans += [{"kind": rule.kind, "version": rule.version, "start": start, "end": end} for start, end in places]
                found.append(spans)
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("due"), pa.array(found, _SPANS)], names=_NAMES)

    seen = read_ledger(blobs.sparkSession, folder).select("blob", F.explode("scanned").alias("name"))
    seen = seen.where(F.col("name").isin(*kinds)).groupBy("blob").agg(F.collect_set("name").alias("seen"))
    due = F.array_except(F.array(*map(F.lit, kinds)), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = blobs.dropDuplicates(["blob"]).join(seen, "blob", "left").select("blob", "text", due.alias("due")).where(F.size("due") > 0)
    unseen.mapInArrow(rows, LEDGER).write.mode("append").parquet(folder)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("version", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
_NAMES = ["blob", "scanned", "spans"]


def secrets(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every row of a history, by way of the ledger in ``folder``.

    Takes ``doc_id`` (long), which names the path or version, and ``text``; other
    columns are ignored. Returns per input row ``doc_id`` and ``spans`` (start,
    kind and end in code points, end exclusive), by start and then in the order
    of the rules.

    A null text is empty, and an empty one has no spans. Repeated rows keep a row
    each. An empty table gives an empty one. Two scans may share a ledger, also
    at the same time: what both add counts once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = versions.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    scan_unseen(read.where("text != ''").select("blob", "text"), folder, rules)
    order = F.create_map(*[value for place, rule in enumerate(rules) for value in (F.lit(rule.name), F.lit(place))])
    spans = read_ledger(versions.sparkSession, folder).select("blob", F.inline("spans"))
    spans = spans.withColumn("place", order[F.concat_ws("@", "kind", "version")]).where("place is not null")
    by_blob = spans.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", "place", "kind", "end"))).alias("found"))
    joined = join_facts(read.select("doc_id", "blob"), by_blob, "blob")
    kept = F.transform(F.coalesce("found", F.array()), lambda span: F.struct(span["start"], span["kind"], span["end"]))
    return joined.select("doc_id", kept.alias("spans"))
