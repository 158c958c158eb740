"""Fixity audit of web archive replicas by Merkle trees.

Every record of an archive file is hashed. The hashes of the records in one
range of offsets are hashed together, in order, and so on up to one root per
file. Replicas with equal roots are equal. Where roots differ, only the ranges
that differ are opened, level by level, down to the damaged records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackyard.llm.storage import saved

#: Records of one archive file.
FILE_RECORDS = 2_000
#: Widths of the offset ranges in bytes, from the lowest level up. Above them is the file.
RANGE_BYTES = (1 << 18, 1 << 22)


def warc_records(pages: DataFrame) -> DataFrame:
    """Pages as response records of archive files: ``file``, ``offset``, ``page_id`` and ``record`` (binary).

    Takes ``page_id`` (long), ``url`` and ``html``; other columns are ignored.
    Pages with neighbouring ids share a file, in order. Null addresses and pages
    are empty. Rows that repeat an id give a record each. Rows without an id are
    left out; an empty table gives an empty one.
    """
    url, html = F.coalesce(F.col("url").cast("string"), F.lit("")), F.coalesce(F.col("html").cast("string"), F.lit(""))
    head = F.format_string(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Target-URI: %s\r\n"
        "Content-Type: text/html\r\nContent-Length: %d\r\n\r\n",
        F.col("page_id").cast("long"),
        url,
        F.octet_length(html).cast("long"),
    )
    records = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.encode(F.concat(head, html, F.lit("\r\n\r\n")), "UTF-8").alias("record")
    )
    file = F.format_string("pages-%010d.warc", F.floor(F.col("page_id") / FILE_RECORDS))
    before = Window.partitionBy("file").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("file", file).select(
        "file", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)).alias("offset"), "page_id", "record"
    )


def record_hashes(records: DataFrame) -> DataFrame:
    """Leaves of the trees: ``file``, ``offset``, ``length`` and ``hash``. A null record has length 0."""
    record = F.coalesce("record", F.lit(b""))
    return records.where("file is not null and offset is not null").select(
        "file", "offset", F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("hash")
    )


def _parents(nodes: DataFrame, place: Column) -> DataFrame:
    """Hash the nodes of each range in order. A range holds a bounded number of nodes."""
    return nodes.groupBy("file", place.alias("range")).agg(
        F.sha2(F.concat_ws(",", F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda node: node["hash"])), 256).alias("hash")
    )


def merkle_levels(leaves: DataFrame) -> list[DataFrame]:
    """Ranges of every level from the lowest to the roots: ``file``, ``range`` and ``hash``."""
    levels, nodes, width = [], leaves.select("file", F.col("offset").alias("place"), "hash"), 1
    for size in RANGE_BYTES:
        levels.append(saved(_parents(nodes, F.expr(f"place div {size // width}")), "ranges"))
        nodes, width = levels[-1].withColumnRenamed("range", "place"), size
    levels.append(saved(_parents(nodes, F.lit(0).cast("long")), "roots"))
    return levels


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Damaged records of two replicas: ``file``, ``offset``, ``first_length``, ``second_length`` and ``damage``.

    Both take ``file``, ``offset`` (long) and ``record`` (binary). ``damage`` is
    ``altered``, or ``missing_in_first`` or ``missing_in_second``. Records that
    a replica holds twice at one offset are compared as one set. Equal or empty
    replicas give an empty table.
    """
    leaves = [saved(record_hashes(replica), "leaves") for replica in (first, second)]
    trees = [merkle_levels(own) for own in leaves]
    suspects = None
    for level in reversed(range(len(RANGE_BYTES) + 1)):
        left, right = trees[0][level], trees[1][level]
        if suspects is not None:
            step = RANGE_BYTES[level + 1] // RANGE_BYTES[level] if level + 1 < len(RANGE_BYTES) else None
            above = F.expr(f"range div {step}") if step else F.lit(0).cast("long")
            left, right = (_within(side, above, suspects) for side in (left, right))
        both = left.withColumnRenamed("hash", "left_hash").join(right.withColumnRenamed("hash", "right_hash"), ["file", "range"], "full")
        suspects = saved(both.where("not (left_hash <=> right_hash)").select("file", "range"), "suspects")
    left, right = (
        _within(own, F.expr(f"offset div {RANGE_BYTES[0]}"), suspects)
        .groupBy("file", "offset")
        .agg(F.max("length").alias("length"), F.array_sort(F.collect_set("hash")).alias("hashes"))
        for own in leaves
    )
    both = left.select("file", "offset", F.col("length").alias("first_length"), F.col("hashes").alias("first_hashes")).join(
        right.select("file", "offset", F.col("length").alias("second_length"), F.col("hashes").alias("second_hashes")),
        ["file", "offset"],
        "full",
    )
    damage = (
        F.when(F.col("first_hashes").isNull(), "missing_in_first")
        .when(F.col("second_hashes").isNull(), "missing_in_second")
        .otherwise("altered")
    )
    return both.where("not (first_hashes <=> second_hashes)").select(
        "file", "offset", "first_length", "second_length", damage.alias("damage")
    )


def _within(nodes: DataFrame, above: Column, suspects: DataFrame) -> DataFrame:
    """Nodes below ranges that differ."""
    marked = suspects.select(F.col("file").alias("suspect_file"), F.col("range").alias("suspect_range"))
    return nodes.join(marked, (F.col("file") == F.col("suspect_file")) & (above == F.col("suspect_range")), "left_semi")
