"""Language identification by compression.

Text that resembles a language's sample compresses well with that sample as
dictionary. Every text is encoded in short blocks with one zstandard
raw-content dictionary per language; the smallest total wins, and its lead
over the runner-up is the score. A narrow lead means that the text cannot be
told apart, so such documents are rejected.

Rows stay where they are: training reads a bounded sample, prediction is a
map over the documents without a shuffle.
"""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BLOCK = 512
LEVEL = 5
SHARES = 16


def letters(text: Column) -> Column:
    """Lower-cased words of letters, joined by one space: what languages differ in."""
    return F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}]+", " ")))


def train(docs: DataFrame, pieces: int = 1000, piece_chars: int = 100) -> dict[str, bytes]:
    """Dictionary per language from `docs` (text, lang); rows without either are ignored.

    The sample is bounded: `pieces` different pieces per language, picked by
    their hash, of `piece_chars` characters from the middle of a document. Many
    short pieces, each taken once, keep one copied passage from standing for a
    language.
    """
    middle = F.greatest(F.lit(1), F.floor(F.length("text") / 2).cast("int"))
    cut = docs.select("lang", F.substring(F.col("text"), middle, F.lit(piece_chars)).alias("piece"))
    order = [F.xxhash64("piece"), F.col("piece")]
    # First the best of each share, so that a language's last choice is among SHARES * pieces rows at most.
    some = Window.partitionBy("lang", "share").orderBy(*order)
    rows = (
        cut.where("lang is not null and piece is not null")
        .distinct()
        .withColumn("share", F.spark_partition_id() % SHARES)
        .withColumn("nth", F.row_number().over(some))
        .where(F.col("nth") <= pieces)
        .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("nth") <= pieces)
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list(letters(F.col("piece")))), " ").alias("sample"))
        .collect()
    )
    return {r.lang: r.sample.encode() for r in rows if r.sample.strip()}


def _encoder(sample: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def classify(text: str | None, encoders: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """Best language of a text prepared by `letters`, and its lead as a share of the runner-up's size."""
    if not text or not encoders:
        return UNKNOWN, 0.0
    data = text.encode()
    sizes = {
        lang: sum(len(e.compress(data[i : i + BLOCK])) for i in range(0, len(data), BLOCK))
        for lang, e in encoders.items()
    }
    order = sorted(sizes, key=lambda lang: (sizes[lang], lang))
    if len(order) == 1:
        return order[0], 1.0
    return order[0], 1.0 - sizes[order[0]] / sizes[order[1]]


def language_of(text: Column, samples: dict[str, bytes]) -> Column:
    """Struct (lang, score) of a text column. Text that is null or has no letter is `und` with score 0."""

    @F.pandas_udf("lang string, score double")
    def predict(prepared: pd.Series) -> pd.DataFrame:
        encoders = {lang: _encoder(sample) for lang, sample in sorted(samples.items())}
        return pd.DataFrame([classify(t, encoders) for t in prepared], columns=["lang", "score"])

    return predict(letters(text))


def keep_identified(docs: DataFrame, samples: dict[str, bytes], least_lead: float = 0.005) -> DataFrame:
    """`docs` (any columns, text among them) without those of no known language or too narrow a lead."""
    found = language_of(docs["text"], samples)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least_lead))
