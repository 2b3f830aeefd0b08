"""Spelling variants of the words of a corpus, found with bit-sliced position indexes.

For every position and letter, one bit per word of a block tells whether the
word has that letter there. A word is compared with the whole block at once by
walking over its letters: the set of words equal so far and the sets with one
replaced, one missing and one added letter are updated with a few operations
on whole bitsets, the last two reading the index one position off.

Words that differ by one letter share their first or their last half, so only
words of about the same length that share one of the two are put in one block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import compared
from .tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS_A_BLOCK = 1 << 16


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every longest run of Latin letters in `docs`; only A to Z are lower-cased. Null text has none."""
    text = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


class PositionIndex:
    """For a position in the words of a block, one bitset of words per letter that occurs there."""

    def __init__(self, words: np.ndarray):
        self.words = words  # code points, a row per word, zero after its end
        self.width = -(-len(words) // 64)
        self.length = (words != 0).sum(axis=1)

    def bits(self, chosen: np.ndarray) -> np.ndarray:
        """Rows of booleans, one per word, packed into 64-bit numbers."""
        padded = np.zeros((len(chosen), self.width * 64), bool)
        padded[:, : chosen.shape[1]] = chosen
        return np.packbits(padded, axis=1).view(np.uint64)

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For every asked letter, the words with that letter at `position`."""
        if not 0 <= position < self.words.shape[1]:
            return np.zeros((len(letters), self.width), np.uint64)
        column = self.words[:, position]
        present = np.unique(column[column != 0])
        if not len(present):
            return np.zeros((len(letters), self.width), np.uint64)
        sets = self.bits(column == present[:, None])
        place = np.minimum(np.searchsorted(present, letters), len(present) - 1)
        return np.where((present[place] == letters)[:, None], sets[place], np.uint64(0))

    def one_error(self, asked: np.ndarray, shorter: int, same_half: bool) -> np.ndarray:
        """The words at one replaced, missing or added letter from each asked word, all of the same length.

        Only pairs whose shorter word has `shorter` letters count, and of these
        those that share the first half of it, or those that do not.
        """
        length = asked.shape[1]
        equal = np.repeat(self.bits(np.ones((1, len(self.words)), bool)), len(asked), axis=0)
        replaced, added, missing = (np.zeros_like(equal) for _ in range(3))
        half = shorter // 2
        same_start = equal
        for i in range(length):
            letters = asked[:, i]
            here = self.having(i, letters)
            replaced = (replaced & here) | (equal & ~here)
            added = (added | equal) & self.having(i + 1, letters)
            missing = (missing & self.having(i - 1, letters)) | equal
            equal = equal & here
            if i < half:
                same_start = equal
        of_length = [self.bits((self.length == n)[None, :]) for n in (length, length + 1, length - 1)]
        near = missing & of_length[2]
        if length == shorter:
            near = (replaced & of_length[0]) | ((added | equal) & of_length[1])
        return near & (same_start if same_half else ~same_start)


def _code_points(words: pd.Series, length: int) -> np.ndarray:
    return np.array(words.to_list(), f"U{length}").view(np.uint32).reshape(len(words), length)


def _near_words(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
    """Per asked word: how many near words the block holds, and the most frequent of them."""
    out = [pd.DataFrame({"word": [], "n_near": [], "near": [], "near_n": []})]
    if not len(asked) or not len(filed):
        return out[0]
    shorter, suffix = int(filed["shorter"].iloc[0]), bool(filed["suffix"].iloc[0])
    filed = filed.sort_values(["n", "word"], ascending=[False, True])  # the first near word is the best one
    index = PositionIndex(_code_points(filed["word"], shorter + 1))
    names, counts = filed["word"].to_numpy(), filed["n"].to_numpy()
    for length, words in asked["word"].groupby(asked["word"].str.len()):
        for i in range(0, len(words), 1024):
            some = words.iloc[i : i + 1024]
            near = index.one_error(_code_points(some, length), shorter, same_half=not suffix)
            held = np.unpackbits(near.view(np.uint8), axis=1, count=len(names)).view(bool)
            found = np.flatnonzero(held.any(axis=1))
            best = held[found].argmax(axis=1)
            out.append(pd.DataFrame({"word": some.to_numpy()[found], "n_near": held[found].sum(axis=1), "near": names[best], "near_n": counts[best]}))
    return pd.concat(out[1:])


def _by_halves(words: DataFrame) -> DataFrame:
    """Every word four times: as the shorter (or equal) and as the longer of a pair, by its first and its last half."""
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).where("shorter > 0")
    half = F.floor(F.col("shorter") / 2).cast("int")  # of the letters that stay, at least half stand before or after the error
    ends = F.array(
        F.struct(F.lit(False).alias("suffix"), F.left("word", half).alias("part")),
        F.struct(F.lit(True).alias("suffix"), F.right("word", half).alias("part")),
    )
    return sized.select("word", "n", "shorter", F.inline(ends))


def variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Group a vocabulary (word, n) by spelling: word, form, root, n, n_near, form_n.

    Words are near if one inserted, deleted or replaced code point turns one
    into the other; n_near counts a word's near words. The most frequent one
    (ties: the first in code-point order) is its form, if it is at least
    `times` (above 1) as frequent as the word. The root is where following the
    forms ends. Rows that repeat a word add up; null and empty words are left
    out, and no words give no rows.
    """
    vocabulary = stored(words.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    entries = stored(_by_halves(vocabulary), "word-halves")
    # Halves are put together until a block is full; a common half is split again by `compared`.
    sizes = entries.groupBy("shorter").agg(F.ceil(F.count(F.lit(1)) * (F.col("shorter") + 1) / LETTERS_A_BLOCK).alias("blocks"))
    filed = entries.join(F.broadcast(sizes), "shorter").select(
        "shorter", "suffix", F.pmod(F.xxhash64("part"), "blocks").alias("block"), "word", "n"
    )
    keys = ["shorter", "suffix", "block"]
    found = compared(
        filed.select(*keys, "word"), filed, keys, ("word", "word"), _near_words, "word string, n_near bigint, near string, near_n bigint"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    formed = F.col("best.n") * -1 >= F.col("n") * times
    forms = stored(
        vocabulary.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(formed, F.col("best.word")).alias("form"),
            F.when(formed, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame) -> DataFrame:
    """(word, root) with every root followed to its end; each pass doubles the steps taken."""
    steps = stored(steps, "roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        steps = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
