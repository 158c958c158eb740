"""Removal of line passages that repeat across documents.

Every line is looked at together with the next one that is not blank. A pair
that stood earlier in the corpus is repeated: earlier means in a document with
a smaller id, or further up in the same one. Repeated pairs that share a line
make up a passage, whatever stands around it, and so does a repeated line of
fifty words or more by itself. A passage of twenty words or more is removed as
a whole; only fewer than twenty words before its first or behind its last long
line stay, as such short lines follow many texts. The first occurrence of a line
never belongs to a repeated pair, so every line stays somewhere.

Pairs are compared by their SHA-256 digests. Everything runs as
DataFrame expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackyard.llm.storage import saved

#: A line of so many words is a passage by itself.
LONG_LINE_WORDS = 50
#: Runs of lines with fewer words are too common to be passages.
LEAST_WORDS = 20


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _part(first: Column, last: Column) -> Column:
    return F.slice("lines", first + 1, last - first + 1)


def _is_long(place: Column) -> Column:
    return _spaces(F.get("lines", place)) >= LONG_LINE_WORDS - 1


def _words(first: Column, last: Column) -> Column:
    return F.aggregate(
        _part(first, last),
        F.lit(0),
        lambda total, line: total + F.when(F.trim(line) == "", 0).otherwise(_spaces(F.trim(line)) + 1),
    )


def _print(first: Column, last: Column) -> Column:
    return F.unhex(F.sha2(F.array_join(_part(first, last), "\n"), 256))


def line_pairs(texts: DataFrame) -> DataFrame:
    """Pairs of neighbouring lines, and long lines: ``doc_id``, ``first`` and ``last`` line from 0, and ``print``."""
    lines = texts.select("doc_id", _lines().alias("lines"))
    filled = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda place: F.get("lines", place).rlike(r"\S"))
    placed = lines.select("doc_id", "lines", filled.alias("filled"))
    pairs = F.transform(
        F.slice("filled", F.lit(1), F.greatest(F.size("filled") - 1, F.lit(0))),
        lambda first, number: F.struct(first.alias("first"), F.get("filled", number + 1).alias("last")),
    )
    long = F.transform(
        F.filter("filled", _is_long),
        lambda place: F.struct(place.alias("first"), place.alias("last")),
    )
    spans = placed.select("doc_id", "lines", F.concat(pairs, long).alias("spans"))
    printed = F.transform(
        "spans", lambda span: F.struct(span["first"], span["last"], _print(span["first"], span["last"]).alias("print"))
    )
    return spans.select("doc_id", F.inline(printed).alias("first", "last", "print"))


def without_repeated_passages(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every document without the passages that stay elsewhere.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``text``, ``n_removed``, the number of
    lines taken out, and, if columns are named in ``carry``, their values as the
    struct ``carried``. Only whole lines are removed.

    A null text stays null, and an empty one empty. Rows that repeat an id count
    as one document, so their passages stay in each. Rows without an id keep
    their text. An empty table gives an empty table.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *carried)
    carried = ["carried"] if carry else []
    pairs = saved(line_pairs(texts.where("doc_id is not null")), "pairs")
    repeated = saved(
        pairs.groupBy("print")
        .agg(F.min(F.struct("doc_id", "first")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .select("print", F.col("kept.doc_id").alias("keeper"), F.col("kept.first").alias("keeper_first")),
        "repeated",
    )
    stays = (F.col("doc_id") == F.col("keeper")) & (F.col("first") == F.col("keeper_first"))
    found = (
        pairs.join(repeated, "print")
        .where(~stays)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("first", "last", "print"))).alias("found"))
    )
    # Rows that share an id may differ in text, so each pair is looked up in the row's own lines.
    own = F.filter("found", lambda pair: _print(pair["first"], pair["last"]) == pair["print"])
    met = texts.join(found, "doc_id", "left").select("doc_id", "text", *carried, _lines().alias("lines"), "found")
    met = met.select("doc_id", "text", *carried, "lines", own.alias("own"))
    begins = F.filter("own", lambda pair, n: (n == 0) | (F.get("own", n - 1)["last"] < pair["first"]))
    ends = F.filter("own", lambda pair, n: (n == F.size("own") - 1) | (F.get("own", n + 1)["first"] > pair["last"]))

    def run(begin: Column, end: Column) -> Column:
        long = F.filter(F.sequence(begin["first"], end["last"]), _is_long)
        return F.struct(begin["first"].alias("first"), end["last"].alias("last"), long.alias("long"))

    def passage(run: Column) -> Column:
        first, last = F.get(run["long"], F.lit(0)), F.get(run["long"], F.size(run["long"]) - 1)
        few_before = _words(run["first"], first - 1) < LEAST_WORDS
        few_behind = _words(last + 1, run["last"]) < LEAST_WORDS
        return F.struct(
            F.when(few_before, first).otherwise(run["first"]).alias("first"),
            F.when(few_behind, last).otherwise(run["last"]).alias("last"),
        )

    passages = F.transform(F.zip_with(begins, ends, run), passage)
    removed = F.filter(passages, lambda passage: _words(passage["first"], passage["last"]) >= LEAST_WORDS)
    decided = met.select("doc_id", "text", *carried, "lines", removed.alias("removed"))

    def before(passage: Column, number: Column) -> Column:
        start = F.when(number == 0, F.lit(0)).otherwise(F.get("removed", number - 1)["last"] + 1)
        return F.slice("lines", start + 1, passage["first"] - start)

    tail = F.slice("lines", F.element_at("removed", -1)["last"] + 2, F.size("lines"))
    rest = F.flatten(F.concat(F.transform("removed", before), F.array(tail)))
    some = F.coalesce(F.size("removed"), F.lit(0)) > 0
    n_removed = F.aggregate("removed", F.lit(0), lambda total, passage: total + passage["last"] - passage["first"] + 1)
    return decided.select(
        "doc_id",
        F.when(some, F.array_join(rest, "\n")).otherwise(F.col("text")).alias("text"),
        F.when(some, n_removed).otherwise(F.lit(0)).cast("long").alias("n_removed"),
        *carried,
    )
