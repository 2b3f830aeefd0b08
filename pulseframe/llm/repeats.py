"""Removing passages that stand in more than one place, by seed and extend.

Seeds are winnowed anchors: of the hashes of some consecutive words inside any
window, the smallest is an anchor, so a repeated window holds a repeated
anchor. An anchor that occurs twice is extended both ways to the stretch of all
windows that share it. A stretch that occurs twice is repeated as a whole; that
settles the inside of long copies. A stretch that differs from all others, as
at the ends of copies, is compared window by window with one example of every
other stretch around the same anchor. A document's overlapping repeats together are its maximal repeats.

Never are pairs of documents formed. What is shuffled is an anchor for about
every seventh word, and windows only at the ends of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import among, free_name, key_filter, may_hold, stored
from .words import joint_word_hashes, passage_hashes, range_hashes, sliding

ROWS_A_BATCH = 50_000
BYTES_TOGETHER = 1 << 18  # their arrays stay in a processor's cache
SPOT_SHIFT = 40  # leaves a word's position in the upper bits, which key filters go by


def _seed_words(window: int) -> int:
    return max(1, window * 2 // 3)


class Texts(NamedTuple):
    """Texts searched together: the hashes of all their words in a row, and the number of words up to each text's end."""

    keys: np.ndarray
    words: np.ndarray
    ends: np.ndarray

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For positions in the row of words: the key of the text there, and the position in that text."""
        text = np.searchsorted(self.ends, words, "right")
        return self.keys[text], words - np.append(0, self.ends)[text]


def seeds(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes by position, and for every window the smallest in it, or 0 if it reaches into the next text."""
    runs = passage_hashes(texts.words, _seed_words(window))
    least = sliding(runs, window - _seed_words(window) + 1)
    across = (texts.ends[:-1, None] + np.arange(1 - window, 0)).ravel()
    least[across[(across >= 0) & (across < len(least))]] = 0
    return runs, least


def anchors(texts: Texts, window: int) -> np.ndarray:
    """Hashes of the seeds that are the smallest of a window, by position."""
    runs, least = seeds(texts, window)
    if not len(least):
        return least
    width = window - _seed_words(window) + 1
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    return runs[sliding(padded, width, np.maximum) == runs]


def stretches(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of a text's windows with the same smallest seed: that seed, the first window and the number of windows."""
    least = seeds(texts, window)[1]
    begins = np.ones(len(least), np.bool_)
    begins[1:] = least[1:] != least[:-1]
    begins[texts.ends[texts.ends < len(least)]] = True
    first = np.flatnonzero(begins)
    count = np.diff(np.append(first, len(least)))
    inside = least[first] > 0
    return least[first[inside]], first[inside], count[inside]


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(text_key, repeats): for texts with repeated windows, an array of (start, windows).

    `start` is the word where a row of `windows` repeated windows begins. A
    window is repeated if its words also start anywhere else, in another row or
    in the same one. text_key is a 64-bit hash of the text, so copies of a text
    share a row. Passages are compared by 64-bit hashes of their words.
    """
    share = docs.sparkSession.sparkContext.broadcast
    texts = docs.where("text is not null").select(F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_key"))

    twice = _found(texts, lambda some: [anchors(some, window)], "anchor").groupBy("anchor").count().where("count > 1")
    known = share(key_filter(twice.select("anchor")))

    def extended(some: Texts) -> list[np.ndarray]:
        anchor, first, count = stretches(some, window)
        there = may_hold(known.value, anchor)
        anchor, first, count = anchor[there], first[there], count[there]
        passage = range_hashes(some.words, first, first + count - 1 + window)
        return [passage, anchor, *some.places(first), count]

    long = stored(_found(texts, extended, "passage", "anchor", "text_key", "start", "windows"), "stretches")
    spot = F.col("text_key").bitwiseXOR(F.shiftleft("start", SPOT_SHIFT))
    counted = long.groupBy("passage").agg(
        F.count(F.lit(1)).alias("places"), F.min("anchor").alias("anchor"), F.min(spot).alias("spot")
    )
    counted = stored(counted, "counted")
    unsettled = counted.where("places = 1").select("anchor").distinct()
    examples = counted.where("places > 1").join(unsettled, "anchor", "left_semi").select("spot")
    compared = share(key_filter(counted.where("places = 1").select("spot").unionByName(examples)))

    def one_by_one(some: Texts) -> list[np.ndarray]:
        anchor, first, count = stretches(some, window)
        key, start = some.places(first)
        spots = (key ^ (start << SPOT_SHIFT)).view(np.uint64)
        there = may_hold(known.value, anchor) & may_hold(compared.value, spots)
        first, count = first[there], count[there]
        first = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return [range_hashes(some.words, first, first + window), *some.places(first)]

    single = stored(_found(texts, one_by_one, "passage", "text_key", "start"), "windows")
    again = stored(single.groupBy("passage").count().where("count > 1").select("passage"), "again")
    single = single.where(among(key_filter(again), single["passage"]))
    found = long.join(counted.where("places > 1").select("passage"), "passage").select("text_key", "start", "windows")
    found = found.unionByName(single.join(again, "passage").select("text_key", "start", F.lit(1).cast("bigint").alias("windows")))
    return found.groupBy("text_key").agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))


def _found(texts: DataFrame, search: Callable[[Texts], list[np.ndarray]], *names: str) -> DataFrame:
    """What `search` finds in the texts: bigint columns `names`, any number of rows a text.

    Most texts are short, so that numpy's calls cost more than the work in
    them. Texts are therefore searched together, up to `BYTES_TOGETHER`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, rows = [], 0
            for some in _together(batch):
                text, keys = some.columns
                waiting.append(search(Texts(keys.to_numpy(), *joint_word_hashes(text.to_pylist()))))
                rows += len(waiting[-1][0])
                if rows > ROWS_A_BATCH:
                    yield _joined(waiting, names)
                    waiting, rows = [], 0
            if rows:
                yield _joined(waiting, names)

    return texts.mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def _together(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, each with fewer than `BYTES_TOGETHER` bytes of text after its first row."""
    share = np.cumsum(pc.binary_length(batch.column(0)).to_numpy(), dtype=np.int64) // BYTES_TOGETHER
    first = np.flatnonzero(np.diff(share, prepend=-1))
    for start, end in zip(first, np.append(first[1:], len(share))):
        yield batch.slice(start, end - start)


def _joined(found: list[list[np.ndarray]], names: tuple[str, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)], names=names)


def cut(text: bytes, ranges: Iterable[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Number of words, number of those in any of `ranges` (first word, end), and the others joined by one space."""
    words, kept, done = text.split(), [], 0
    for first, end in sorted(ranges):
        kept += words[done:first]
        done = max(done, end)
    kept += words[done:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def without_repeats(docs: DataFrame, window: int = 35, digest_only: bool = False) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_words, n_removed and what is left of the text.

    Every word inside a repeated window goes, in all places where it stands.
    Null text has no words. The rest comes as `kept` (words joined by one
    space) or, with `digest_only`, as kept_sha256, the hex digest of that string.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = free_name(rows, "text_key")
    found = repeated_windows(rows, window)
    joined = rows.withColumn(key, F.xxhash64("text")).join(found, key, "left")
    last = "kept_sha256" if digest_only else "kept"

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, counts in zip(*batch.columns[1:]):
                repeats = zip(starts.as_py() or [], counts.as_py() or [])
                words, removed, kept = cut(text.as_py(), ((first, first + count - 1 + window) for first, count in repeats))
                out.append((words, removed, hashlib.sha256(kept).hexdigest() if digest_only else kept.decode()))
            if out:
                columns = [batch.column(0), *(pa.array(list(c)) for c in zip(*out))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", last])

    return joined.select("doc_id", F.col("text").cast("binary").alias("text"), "repeats.start", "repeats.windows").mapInArrow(
        rest, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, n_removed bigint, {last} string"
    )
