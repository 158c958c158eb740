"""Personal data and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Removing
them is not enough when a rare nickname stands beside the same address again
and again: the nickname reveals the address. So the corpus is asked how much.

Every distinct value found is a protected entity. The information that a term
discloses about an entity is their pointwise mutual information over documents,
as a share of the entity's own information content:

    disclosure = log(P(entity | term) / P(entity)) / -log P(entity)

It is 1 if the term only occurs in documents with the entity, and about 0 if
they are unrelated. Terms beside an entity in several different texts whose
disclosure passes a threshold are generalised or removed wherever they occur.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackyard.llm.membership import bit_field, may_hold
from trackyard.llm.storage import saved
from trackyard.llm.words import codes_of, encoded

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on each side of an entity that count as beside it.
NEIGHBOUR_WORDS = 8
#: Different texts in which a term must stand beside the same entity.
LEAST_TEXTS = 3
#: Terms are generalised from the first disclosure on and removed from the second.
GENERALISE_FROM, REMOVE_FROM = 0.9, 0.97

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[^\W_]{3,}")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each @ is looked at once, so odd texts take no longer."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def entity_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all personal data in a text, by start and kind."""
    spans = [(start, "email", end) for start, end in emails(text)]
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            parts = [part.lstrip("0") for part in match[0].split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                spans.append((match.start(), "ip", match.end()))
        for match in _CARD.finditer(text):
            if 14 <= len(match[0]) <= 2 * 19:
                digits = match[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    spans.append((match.start(), "card", match.end()))
        for match in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(match[0])) <= 15:
                spans.append((match.start(), "phone", match.end()))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[1])))


def neighbours(text: str, spans: list[tuple[int, str, int]]) -> set[tuple[int, str]]:
    """(entity code, term) of every term beside an entity, in small letters."""
    parts, done = [], 0
    for start, _, end in spans:
        parts += [text[done:start], " " * (end - max(start, done))]
        done = max(done, end)
    rest = "".join([*parts, text[done:]])
    found = set()
    places = [(match.start(), match[0].lower()) for match in _TERM.finditer(rest)]
    starts = np.array([start for start, _ in places], np.int64)
    for start, kind, end in spans:
        entity = xxhash.xxh3_64_intdigest(encoded(f"{kind}:{text[start:end].lower()}")) - 2**63
        left, right = np.searchsorted(starts, [start, end])
        for _, term in places[max(0, left - NEIGHBOUR_WORDS) : right + NEIGHBOUR_WORDS]:
            found.add((entity, term))
    return found


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
_BESIDE = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.string())]))


def _print(text: str | None) -> int:
    return xxhash.xxh3_64_intdigest(encoded(text)) - 2**63


def _entity_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints, spans, beside = [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            own = entity_spans(text)
            prints.append(_print(text))
            spans.append([{"start": start, "kind": kind, "end": end} for start, kind, end in own])
            beside.append([{"entity": entity, "term": term} for entity, term in neighbours(text, own)] if own else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints, pa.int64()), pa.array(spans, _SPANS), pa.array(beside, _BESIDE)],
            names=["doc_id", "text_print", "spans", "beside"],
        )


def _held_terms(text: str, field: np.ndarray) -> list[str]:
    terms = list({term.lower() for term in set(_TERM.findall(text))})
    held = may_hold(field, codes_of([encoded(term) for term in terms]))
    return [terms[place] for place in np.flatnonzero(held)]


def _count_rows(batches: Iterator[pa.RecordBatch], field: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents of a batch that hold each term of the field."""
    for batch in batches:
        counts = Counter()
        for value in batch.column("text"):
            counts.update(_held_terms(value.as_py() or "", field))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["term", "n"]
        )


def _place_rows(batches: Iterator[pa.RecordBatch], field: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Places of the field's terms in every text."""
    for batch in batches:
        rows = []
        for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            text = value.as_py() or ""
            if held := set(_held_terms(text, field)):
                own = _print(text)
                for match in _TERM.finditer(text):
                    if (term := match[0].lower()) in held:
                        rows.append((doc_id, own, term, match.start(), match.end()))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
            names=["doc_id", "text_print", "term", "start", "end"],
        )


def _code_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = codes_of([encoded(term) for term in batch.column("term").to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64))], names=["code"])


def _term_field(terms: DataFrame) -> np.ndarray:
    return bit_field(terms.select("term").mapInArrow(_code_rows, "code long"), F.col("code"))


def revealing_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Terms that disclose an entity: ``term`` and its highest ``disclosure``."""
    beside = found.select("text_print", F.explode("beside").alias("b")).select("text_print", "b.entity", "b.term")
    pairs = (
        beside.groupBy("entity", "term", "text_print")
        .agg(F.count("*").alias("n"))
        .groupBy("entity", "term")
        .agg(F.sum("n").alias("n_both"), F.count("*").alias("n_texts"))
        .where(F.col("n_texts") >= LEAST_TEXTS)
    )
    pairs = saved(pairs, "beside")
    field = _term_field(pairs)
    holders = texts.mapInArrow(lambda batches: _count_rows(batches, field), "term string, n long")
    terms = holders.groupBy("term").agg(F.sum("n").alias("n_term"))
    owners = (
        found.select(F.explode(F.array_distinct(F.transform("beside", lambda b: b["entity"]))).alias("entity"))
        .groupBy("entity")
        .agg(F.count("*").alias("n_entity"))
    )
    total = found.agg(F.count("*").alias("n_all"))
    content = F.log(F.col("n_all") / F.col("n_entity"))
    disclosure = 1 + F.log(F.least(F.lit(1.0), F.col("n_both") / F.col("n_term"))) / content
    return (
        pairs.join(terms, "term")
        .join(owners, "entity")
        .join(F.broadcast(total))
        .where("n_all > n_entity")
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE_FROM)
    )


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data and revealing terms of every document.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``spans`` (start, kind and end in code
    points, end exclusive; the kind is one of ``KINDS``) by start and kind, and
    ``disclosures``, the disclosure of each revealing term found.

    A null or empty text has no spans. Repeated rows keep a row each and count
    as one text when terms are judged. An empty table gives an empty table.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = saved(
        texts.mapInArrow(
            _entity_rows,
            "doc_id long, text_print long, spans array<struct<start: long, kind: string, end: long>>, "
            "beside array<struct<entity: long, term: string>>",
        ),
        "entities",
    )
    terms = saved(revealing_terms(texts, found), "revealing")
    field = _term_field(terms)
    places = texts.mapInArrow(
        lambda batches: _place_rows(batches, field), "doc_id long, text_print long, term string, start long, end long"
    )
    revealed = (
        places.join(terms, "term")
        .groupBy("doc_id", "text_print")
        .agg(
            F.collect_set(F.struct("start", F.lit("term").alias("kind"), "end")).alias("more"),
            F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("disclosures"),
        )
    )
    joined = found.alias("f").join(
        revealed.alias("r"),
        F.expr("f.doc_id <=> r.doc_id and f.text_print = r.text_print"),
        "left",
    )
    free = F.filter(
        F.coalesce("more", F.array().cast("array<struct<start: long, kind: string, end: long>>")),
        lambda term: ~F.exists("spans", lambda span: (span["start"] < term["end"]) & (term["start"] < span["end"])),
    )
    return joined.select("f.doc_id", F.array_sort(F.concat("spans", free), _by_place).alias("spans"), "disclosures")


def _by_place(left: Column, right: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    order = F.when(left["start"] != right["start"], F.signum(left["start"] - right["start"]))
    return order.otherwise(F.signum(F.array_position(kinds, left["kind"]) - F.array_position(kinds, right["kind"]))).cast("int")


def sanitised(text: str | None, spans: list, disclosures: dict[str, float] | None) -> str | None:
    """A text with its personal data replaced by the kind, and revealing terms generalised or removed."""
    if text is None:
        return None
    parts, done = [], 0
    for start, kind, end in spans:
        if start < done:
            continue
        parts.append(text[done:start])
        if kind != "term":
            parts.append(f"<{kind}>")
        elif (disclosures or {}).get(text[start:end].lower(), 0) < REMOVE_FROM:
            parts.append("<name>" if text[start].isupper() else "<word>")
        done = end
    return "".join([*parts, text[done:]])
