"""Finding benchmark items inside documents by containment of word shingles.

An item is short and a document may be long, so their Jaccard similarity says
little; what counts is the share of the item's shingles that the document
holds. Items are partitioned by size. In each partition an item's MinHash
sketch keeps just as many of its smallest shingle hashes as could be missing
at the containment sought, plus one: a document that contains the item then
holds at least one of them, whatever its length. Documents that do are checked
against all shingles of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import free_name
from .words import passage_hashes, word_hashes


# Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = r"([\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}])"


def plain_words(text: Column) -> Column:
    """Lower-cased letters and digits, with a space for everything between: punctuation and case hide no copy.

    In scripts written without spaces, every letter is a word.
    """
    apart = F.regexp_replace(text, UNSPACED, " $1 ")
    return F.lower(F.regexp_replace(apart, r"[^\p{L}\p{N}]+", " ")).cast("binary")


def shingles(text: bytes, size: int) -> np.ndarray:
    """Distinct hashes of every run of `size` words, in order of size; none if there are fewer words."""
    return np.unique(passage_hashes(word_hashes(text), size))


class ItemIndex:
    """Sketches and full shingle sets of a bounded block of benchmark items.

    Items with fewer words than a shingle are one shingle of their own length.
    """

    def __init__(self, items: list[tuple[int, bytes]], shingle: int, containment: float, shortest: int = 1):
        self.containment, self.sets, sketches = containment, [], {}
        for item, text in items:
            words = len(word_hashes(text))
            if words >= max(shortest, 1):
                length = min(shingle, words)
                held = shingles(text, length)
                needed = int(np.ceil(containment * len(held) - 1e-9))  # alike for all items of a size
                sketch = held[: len(held) - needed + 1]
                sketches.setdefault(length, []).append((sketch, np.full(len(sketch), len(self.sets))))
                self.sets.append((item, held))
        self.sketches = []
        for length, parts in sketches.items():
            hashes, owners = (np.concatenate(p) for p in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            self.sketches.append((length, hashes[order], owners[order]))

    def found_in(self, text: bytes) -> list[tuple[int, float]]:
        """Items that the text contains, each with the share of its shingles found there."""
        words, out = word_hashes(text), []
        for length, hashes, owners in self.sketches:
            held = passage_hashes(words, length)
            if not len(held):
                continue
            spots = np.searchsorted(hashes, held)
            hits = np.unique(held[hashes[np.minimum(spots, len(hashes) - 1)] == held])
            low, high = np.searchsorted(hashes, hits, "left"), np.searchsorted(hashes, hits, "right")
            for n in sorted({int(n) for a, b in zip(low, high) for n in owners[a:b]}):
                item, wanted = self.sets[n]
                share = float(np.isin(wanted, held).mean())
                if share >= self.containment - 1e-9:
                    out.append((item, share))
        return out


def contained_items(
    docs: DataFrame, items: DataFrame, shingle: int = 5, containment: float = 0.8, block: int = 20_000, shortest: int = 1
) -> DataFrame:
    """`docs` (any columns, text among them) with a column `items` of (item_id, containment), empty if clean.

    `items` holds item_id and text. It is read in blocks of `block` items, the
    most that is sent to the executors at once; each block costs a pass over
    the documents and nothing is shuffled. Items of fewer than `shingle` words
    are found where all their words stand in a row; those of fewer than
    `shortest` are not searched for. Null texts hold nothing.
    """
    out = free_name(docs, "items")
    docs = docs.withColumn(out, F.array().cast("array<struct<item_id: bigint, containment: double>>"))
    for index in _blocks(items, block, shingle, containment, shortest):
        found = _search(index, docs.sparkSession)
        docs = docs.withColumn(out, F.concat(F.col(out), found(plain_words(F.coalesce("text", F.lit(""))))))
    return docs


def _blocks(items: DataFrame, block: int, *settings: float) -> Iterator[ItemIndex]:
    rows = []
    for row in items.where("item_id is not null and text is not null").select("item_id", plain_words(F.col("text"))).toLocalIterator():
        rows.append((row[0], bytes(row[1])))
        if len(rows) == block:
            yield ItemIndex(rows, *settings)
            rows = []
    if rows:
        yield ItemIndex(rows, *settings)


def _search(index: ItemIndex, spark):
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("array<struct<item_id: bigint, containment: double>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        rows = [[{"item_id": i, "containment": c} for i, c in shared.value.found_in(t.as_py())] for t in texts]
        return pa.array(rows, kind)

    return found


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without the documents that contain a benchmark item, at five-word shingles and 80% containment.

    A shorter item is a common phrase as well, so holding one is no reason to drop a document.
    """
    marked = contained_items(docs, items, shortest=5)
    name = marked.columns[-1]
    return marked.where(F.size(name) == 0).drop(name)
