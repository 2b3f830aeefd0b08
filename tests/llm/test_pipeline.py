"""The five stages from raw documents to a training mix, on a small folder of made-up tables."""

import os

import corpus_pipeline
from pulseframe.llm.tables import stored

ENGLISH = "the river runs past the old mill where children of the village number {} like to fish and swim in summer"
GERMAN = "der fluss fliesst an der alten muehle nummer {} vorbei wo die kinder des dorfes im sommer gerne angeln und baden"
LEAK = "which planet of our solar system has the largest number of known moons and how many of them were found lately"


def test_stages_drop_and_change_what_they_should(spark, scratch):
    texts = {n: ((ENGLISH if n % 2 else GERMAN).format(n) + f" {n * 7919} {n * 104729} " * 8, "en" if n % 2 else "de") for n in range(1, 41)}
    texts[1] = (texts[1][0] + " write to made.up@example.org", "en")
    texts |= {50: (texts[3][0], "en"), 51: (texts[5][0] + " " + LEAK, "en"), 52: ("", "en"), 53: (None, None), 54: ("12345 !!", None)}
    rows = [(n, text, lang, f"source{n % 3}", len(text or "")) for n, (text, lang) in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "documents.parquet"))
    items = spark.createDataFrame([(1, LEAK)], "item_id long, text string")
    items.write.parquet(os.path.join(scratch, "benchmark.parquet"))

    docs, kept = spark.read.parquet(os.path.join(scratch, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, scratch), "test-stage")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        if name != "mixing":
            assert set(docs.columns) == {"doc_id", "text", "lang", "source", "n_chars"}
    assert not {52, 53, 54} & set(kept["language"])
    assert len({3, 50} & set(kept["near duplicates"])) == 1
    assert 51 not in kept["benchmark"]
    assert "[EMAIL]" in kept["personal data"][1].text and "example.org" not in kept["personal data"][1].text
    assert kept["mixing"].keys() <= kept["personal data"].keys() and kept["mixing"]
