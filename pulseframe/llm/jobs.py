"""Jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.session import job_dir

from . import decontaminate, exact_copies, language, mixing, neighbours, page_text, privacy, repeats, simhash, warc
from .tables import stored

SHINGLE_WORDS = 4
MOST_BITS = 4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that have one; the rest is held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    samples = language.train(docs.where(~held_out))
    found = language.language_of(F.col("text"), samples)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), SHINGLE_WORDS, MOST_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or more that stand elsewhere too."""
    return repeats.without_repeats(table(spark, folder, "documents"), window=35, digest_only=True)


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id and the share of the item's shingles found."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    marked = decontaminate.contained_items(docs, table(spark, folder, "benchmark"))
    return marked.select("doc_id", F.inline("items"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def alternating_curriculum(sources: list) -> dict[str | None, mixing.Schedule]:
    """Weights 5, 2, 1 in turn; every other source fades out over the training time, the rest fade in."""
    out = {}
    for n, source in enumerate(sources):
        weight = (5, 2, 1)[n % 3]
        first, last = (1.5, 0.5) if n % 2 == 0 else (0.5, 1.5)
        out[source] = [(0.0, first * weight), (1.0, last * weight)]
    return out


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the training mix takes, in order of first use; unused documents come last."""
    docs = table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("words")), "sizes")
    mixed = stored(mixing.mix(sizes, alternating_curriculum, F.col("words")), "mix")
    first = F.coalesce(F.try_element_at("positions", F.lit(1)), F.lit(2.0))
    return (
        mixed.select("doc_id", "size", "source_size", "target", "taken", first.alias("first"))
        .repartitionByRange("first", F.xxhash64("doc_id"))  # all unused documents share one position
        .sortWithinPartitions("first")
        .drop("first")
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, and of the words that reveal it."""
    marked = privacy.personal_spans(table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*(F.lit(k) for k in privacy.KINDS))

    def written(spans: Column) -> Column:
        places = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
        return F.array_join(places, ",")

    base = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [
        F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == F.lit(n)), False)).cast("bigint").alias(f"n_{kind}")
        for n, kind in enumerate(privacy.KINDS[:4])
    ]
    return marked.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and list what the archives hold for each."""
    archive = job_dir(spark, "llm-archive", fresh=True)
    warc.write(table(spark, folder, "pages"), archive)
    return warc.captures(warc.read(spark, archive)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page, laid out as a browser shows it."""
    return table(spark, folder, "pages").select("page_id", "url", page_text.visible_text("html").alias("text"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say exactly the same, and which one of them stays."""
    groups = exact_copies.equal_texts(table(spark, folder, "documents"))
    digest = F.sha2(exact_copies.normalised(F.col("text")), 256)
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256"))
