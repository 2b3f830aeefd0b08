"""Exact duplicates of texts, found by splitting the documents by successive pieces of their text.

The first split goes by the first characters, each later one by the next,
longer piece of what is still together. A document alone in its group is done,
and so is a group whose text has ended: its documents are equal. Texts are thus
compared as they are, without digests, and only as far as others share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.bloom import BloomFilter

from .tables import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_PIECE = 256
GROWTH = 16  # how much longer each piece is than the one before it
HOT_SHARE = 1000  # groups with at least one row in so many are joined without a shuffle


def normalised(text: Column) -> Column:
    """A text as it is compared: only A to Z are lower-cased; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())


def _piece(start: int, length: int) -> Column:
    return normalised(F.substring("doc.text", start + 1, length))


def _with_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """`rows` with the columns of `groups` (unique keys, n rows each), null where there is no group.

    The few largest groups, at most HOT_SHARE, are broadcast, so their rows
    stay where they are; the others are small enough to meet by key.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(groups.where(F.col("n") * HOT_SHARE >= total))
    cold = groups.where(F.col("n") * HOT_SHARE < total)
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(cold, keys, "left"))


def _groups(docs: DataFrame) -> DataFrame:
    """(doc, keep_id, group_size, kept) for every row of `docs`, whose columns are the fields of `doc`."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")).withColumn("piece", _piece(0, FIRST_PIECE))
    shared = rows.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(shared.withColumn("group", F.monotonically_increasing_id()), "shared-beginnings")
    maybe = BloomFilter(shared, "piece").may_hold("piece")
    left = _with_groups(rows.where(maybe), shared, ["piece"]).select("doc", "group")
    left = stored(left.withColumn("row", F.monotonically_increasing_id()), "text-groups")
    done = [
        part.select("doc", F.col("doc.doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))
        for part in (rows.where(~maybe), left.where("group is null"))
    ]
    left = left.where("group is not null")
    start, length = FIRST_PIECE, FIRST_PIECE * GROWTH
    while not left.isEmpty():
        left = left.withColumn("piece", _piece(start, length))
        last = F.max(F.struct("doc.doc_id", "row")).alias("last")
        groups = stored(left.groupBy("group", "piece").agg(F.count(F.lit(1)).alias("n"), last), "text-pieces")
        ended = (F.col("n") == 1) | (F.char_length("piece") < length)
        split = stored(_with_groups(left, groups, ["group", "piece"]).select("doc", "row", "last", "n", ended.alias("ended")), "text-groups")
        kept = F.col("row") == F.col("last.row")
        done.append(split.where("ended").select("doc", F.col("last.doc_id").alias("keep_id"), F.col("n").alias("group_size"), kept.alias("kept")))
        left = split.where("not ended").select("doc", "row", F.col("last.row").alias("group"))
        start, length = start + length, length * GROWTH
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def equal_texts(docs: DataFrame) -> DataFrame:
    """For every row of `docs`: doc_id, text, keep_id, group_size, kept.

    Texts are equal if they are the same after lower-casing A to Z; null
    counts as empty. Of equal texts, the row with the largest doc_id is kept
    and keep_id names it; of repeated rows with that doc_id, one is kept. A
    null doc_id comes before all others. An empty table gives no rows.
    """
    return _groups(docs.select("doc_id", "text")).select("doc.*", "keep_id", "group_size", "kept")


def without_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row for each text, chosen as in `equal_texts`; all columns stay as they are."""
    return _groups(docs).where("kept").select("doc.*")
