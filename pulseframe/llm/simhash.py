"""Near-duplicate groups by SimHash, with Golay codewords as fuzzy keys.

A 64-bit fingerprint is cut into three segments of at most 23 bits. The binary
Golay code is perfect: every 23-bit word lies within three bits of exactly one
codeword. If two fingerprints differ in at most four bits, two of the three
segments together differ in at most two, so one word lies within a single
bit of both. Keying a fingerprint by the codewords of its segment pair and of
every word one bit away (at most 11 keys a pair) therefore makes any two such
fingerprints share a key. Fingerprints that share one are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected
from .tables import free_name, stored
from .words import word_spans

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MOST_BITS = 4  # what three segments of this code can find for certain
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
HASH_SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over every run of `shingle` words (repeats count) of a text's UTF-8 form.

    A-Z are lower-cased. A text of fewer words counts as one run; without any word the result is 0.
    """
    starts, ends = word_spans(np.frombuffer(text, np.uint8))
    if not len(starts):
        return 0
    joined = b" ".join(text.lower().split())
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths[:-1] + 1)))
    last = first + lengths
    n = min(shingle, len(starts))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], HASH_SEED) for s, e in zip(first[: len(first) - n + 1].tolist(), last[n - 1 :].tolist())],
        np.uint64,
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int, name: str, keep: list[str]) -> DataFrame:
    """Columns `keep` of `docs` and the signed 64-bit fingerprint of its text as `name`. Null text has no words."""
    rows = docs.select(*(F.col(f"`{c}`") for c in keep), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias(name))
    schema = docs.select(*(F.col(f"`{c}`") for c in keep), F.lit(0).cast("bigint").alias(name)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(len(keep))], np.uint64)
            columns = [*batch.columns[: len(keep)], pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, name])

    return rows.mapInArrow(run, schema)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the code's generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def _codes() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error of at most three bits, and up to five more errors of four bits (-1: none)."""
    nearest, further = np.zeros(2048, np.int64), np.full((2048, 5), -1, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        syndromes = _syndromes(errors)
        if weight < 4:
            nearest[syndromes] = errors
            continue
        order = np.argsort(syndromes, kind="stable")
        errors, syndromes = errors[order], syndromes[order]
        nth = np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)
        further[syndromes, nth] = errors
    return nearest, further


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index into `prints` (unsigned) and key, for every key: the pair of segments and their two codewords."""
    nearest, further = _codes()
    own, near = [], []
    for first, width in SEGMENTS:
        words = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        syndrome = _syndromes(words)
        own.append((words ^ nearest[syndrome]) >> 11)
        more = further[syndrome]
        near.append(np.where(more < 0, -1, (words[:, None] ^ np.maximum(more, 0)) >> 11))
    rows = np.arange(len(prints))
    index, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        options = [(own[i], own[j])]
        options += [(near[i][:, n], own[j]) for n in range(5)] + [(own[i], near[j][:, n]) for n in range(5)]
        for a, b in options:
            there = (a >= 0) & (b >= 0)
            index.append(rows[there])
            keys.append(((pair << 24) | (a << 12) | b)[there])
    return np.concatenate(index), np.concatenate(keys)


def links_within(prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs of at most `most_bits` differing bits do.

    Walks outwards from one fingerprint at a time and compares it only with
    those not reached yet, so a dense group costs little more than its size
    and yields fewer links than members.
    """
    a, b = [], []
    waiting = np.unique(prints)
    while len(waiting) > 1:
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            at = frontier.pop()
            close = np.bitwise_count(waiting ^ at) <= most_bits
            found, waiting = waiting[close], waiting[~close]
            a += [at] * len(found)
            b += found.tolist()
            frontier += list(found)
    return np.array(a, np.uint64), np.array(b, np.uint64)


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between the distinct fingerprints (`print`) that connect all within `most_bits` of each other."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            index, keys = fuzzy_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[index])], names=["key", "print"])

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def linked(groups: pd.Series) -> pd.Series:
        out = []
        for group in groups:
            a, b = links_within(np.asarray(group, np.int64).view(np.uint64), most_bits)
            out.append([{"a": x, "b": y} for x, y in zip(a.view(np.int64).tolist(), b.view(np.int64).tolist())])
        return pd.Series(out)

    shared = (
        prints.mapInArrow(keyed, "key bigint, print bigint")
        .groupBy("key")
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
    )
    # Most small groups share a key by chance; comparing them here spares the trip to Python.
    close = F.exists("prints", lambda a: F.exists("prints", lambda b: (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= most_bits)))
    shared = shared.where((F.size("prints") > 8) | close)
    return shared.select(F.inline(linked("prints"))).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, print, text_key, component_id, root.

    component_id is the smallest doc_id among all documents linked directly or
    through others, root the group's smallest fingerprint, text_key a hash of
    the text. Documents with equal fingerprints are one node of the graph, so
    copies cost one row however many there are. Rows without doc_id take part
    but never name a group unless it has no other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    marked = stored(with_fingerprint(keyed, shingle, "print", ["doc_id", "text_key"]), "fingerprints")
    nodes = marked.groupBy("print").agg(F.min("doc_id").alias("low"))
    roots = connected(fingerprint_links(nodes.select("print"), most_bits))
    rooted = nodes.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "low", F.coalesce("root", "print").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = rooted.join(lowest, "root").select("print", "root", "component_id")
    return marked.join(groups, "print")


def keep_one_of_each(docs: DataFrame, shingle: int, most_bits: int = MOST_BITS) -> DataFrame:
    """`docs` with one row of each near-duplicate group: that of the smallest doc_id (then smallest text hash)."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle, most_bits)
    best = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("best"))
    kept_id, kept_key = free_name(docs, "kept_id"), free_name(docs, "kept_key")
    kept = best.select(F.col("best.doc_id").alias(kept_id), F.col("best.text_key").alias(kept_key))
    key = free_name(docs, "text_key")
    rows = docs.withColumn(key, F.xxhash64("text")).join(
        kept, F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(key) == F.col(kept_key)), "left_semi"
    )
    copy = Window.partitionBy("doc_id", key).orderBy(F.lit(0))
    nth = free_name(docs, "nth")
    return rows.withColumn(nth, F.row_number().over(copy)).where(F.col(nth) == 1).drop(key, nth)
