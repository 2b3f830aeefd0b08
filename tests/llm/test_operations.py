"""Every operation against a brute-force version or an exact round trip, on small tables with odd rows."""

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pulseframe.llm import chat, decontaminate, language, mixing, neighbours, page_text, privacy, repeats, simhash, warc
from pulseframe.llm.words import joint_word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long, items string, text_key string, size string"


def documents(spark, texts, langs=None, sources=None):
    """Documents with three more columns whose names the operations use themselves."""
    langs, sources = langs or [None] * len(texts), sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, langs[i], sources[i], None, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice("ab cd efg hij klmn opq rst uv wxyz one two three four five".split()) for _ in range(words))


def test_language_is_told_from_held_out_text_and_odd_texts_are_rejected(spark):
    # Made-up languages of different syllables.
    syllables = {"x": "ka to mi ru se na".split(), "y": "schl ung ein cht auf".split()}

    def text(lang, seed):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(60))

    train = documents(spark, [text("xy"[i % 2], i) for i in range(80)] + [None, "lost"], ["x", "y"] * 40 + ["x", None])
    samples = language.train(train)
    assert set(samples) == {"x", "y"}
    asked = documents(spark, [text("xy"[i % 2], 1000 + i) for i in range(20)] + [None, "", "12 !?"])
    found = asked.select("doc_id", language.language_of(F.col("text"), samples).alias("l")).orderBy("doc_id").collect()
    assert [r.l.lang for r in found] == ["x", "y"] * 10 + ["und"] * 3
    assert language.keep_identified(asked, samples).columns == asked.columns
    assert language.keep_identified(asked, samples).count() == 20
    assert language.train(train.limit(0)) == {}


def test_language_sample_takes_each_piece_once(spark):
    texts = ["alpha", "beta", "gamma", "delta"]
    # Pieces begin at the middle of a text's length.
    assert language.train(documents(spark, texts * 20, ["x"] * 80), pieces=4) == {"x": b"amma elta eta lpha"}


def test_near_duplicate_groups_equal_all_pairs(spark):
    long = prose(1, 400)
    texts = [long, long, long + " end", long.replace("three", "3", 2), prose(2, 50), "", None, " \t", "one", "ONE", "one two"]
    texts += [prose(i, 6) for i in range(40)]

    def expected(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [expected(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    docs = documents(spark, texts)
    rows = simhash.near_duplicate_groups(docs, 4).orderBy("doc_id").collect()
    assert [(r["print"] % 2**64, r.component_id) for r in rows] == list(zip(prints, group))
    docs = docs.withColumn("kept_id", F.lit(0)).withColumn("kept_key", F.lit("x"))
    kept = simhash.keep_one_of_each(docs.unionByName(docs), 4)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.keep_one_of_each(docs.limit(0), 4).count() == 0


def test_fingerprints_within_four_bits_always_share_a_key():
    pick = np.random.default_rng(3)
    prints = pick.integers(0, 2**64, 3000, dtype=np.uint64)
    near = prints.copy()
    for _ in range(4):
        near ^= np.uint64(1) << pick.integers(0, 64, len(near), dtype=np.uint64)
    a, b = (set(zip(*(x.tolist() for x in simhash.fuzzy_keys(p)))) for p in (prints, near))
    assert {i for i, _ in a & b} == set(range(len(prints)))


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages_equal_brute_force(spark, window):
    shared = prose(7, 60)
    texts = [prose(1, 80), f"{prose(2, 30)} {shared} {prose(3, 9)}", f"{shared}\n{prose(4, 50)}", "la " * 90, prose(1, 80), None, "", "one", f"x {shared[40:]} y"]
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    want = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        want.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = repeats.without_repeats(documents(spark, texts), window).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == want


def test_repeats_keep_ids_that_are_null_or_come_twice(spark):
    shared = prose(7, 12)
    rows = [(1, shared), (1, f"x {shared} y"), (None, shared), (2, None), (None, "one  word\tmore")]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    want = [(1, 12, 12, ""), (1, 14, 12, "x y"), (None, 12, 12, ""), (2, 0, 0, ""), (None, 3, 0, "one word more")]
    assert Counter(map(tuple, got)) == Counter(want)


@pytest.mark.parametrize("window", [1, 2, 5, 35])
def test_short_texts_are_searched_together_with_the_same_findings(window):
    texts = [prose(n, n % 90).encode() for n in range(300)] + [b"", b" \n", prose(1, 90_000).encode(), b"la " * 50, b"la " * 50]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(range(len(texts)))], names=["text", "text_key"])

    def searched(slices):
        out = []
        for some in slices:
            taken = repeats.Texts(some.column(1).to_numpy(), *joint_word_hashes(some.column(0).to_pylist()))
            seed, first, count = repeats.stretches(taken, window)
            out.append((repeats.anchors(taken, window), seed, *taken.places(first), count))
        return [np.concatenate(column).tolist() for column in zip(*out)]

    together = list(repeats._together(batch))
    assert len(together) <= 3 and sum(len(some) for some in together) == len(texts)
    assert searched(together) == searched(batch.slice(n, 1) for n in range(len(texts)))


def test_benchmark_items_are_found_whole_or_nearly_whole(spark):
    item, other = prose(11, 30), prose(12, 30)
    words = item.split()
    texts = [f"{prose(1, 3000)} {item.upper()}! {prose(2, 500)}", " ".join(words[:28]), " ".join(words[:15]), prose(3, 100), None, "", other]
    items = spark.createDataFrame([(1, item), (2, other), (3, "too short"), (4, None), (5, item)], "item_id long, text string")
    for block in (2, 100):
        found = decontaminate.contained_items(documents(spark, texts), items, block=block)
        got = {(r.doc_id, i.item_id) for r in found.collect() for i in r[found.columns[-1]]}
        assert got == {(0, 1), (0, 5), (1, 1), (1, 5), (6, 2)}
    docs = documents(spark, texts)
    assert sorted(r.doc_id for r in decontaminate.without_benchmark_items(docs, items).collect()) == [2, 3, 4, 5]
    assert decontaminate.without_benchmark_items(docs, items.limit(0)).count() == len(texts)


def test_short_items_and_text_without_spaces_are_found(spark):
    chinese = "今天天气很好我们一起去公园散步然后回家吃饭看书睡觉明天再来"
    items = spark.createDataFrame([(1, chinese), (2, "so it goes"), (3, "!")], "item_id long, text string")
    docs = documents(spark, [f"他说{chinese}。好", "And so it goes, on", "so it", chinese[:12]])
    found = decontaminate.contained_items(docs, items)
    assert {(r.doc_id, i.item_id) for r in found.collect() for i in r[found.columns[-1]]} == {(0, 1), (1, 2)}
    assert sorted(r.doc_id for r in decontaminate.without_benchmark_items(docs, items).collect()) == [1, 2, 3]


def test_nearest_neighbours_equal_brute_force_on_few_rows(spark):
    pick = np.random.default_rng(5)
    vectors = [pick.normal(size=8).tolist() for _ in range(300)] + [[1.0] * 8] * 30
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0], []]
    rows = [(i, v) for i, v in enumerate(vectors + odd)] + [(0, vectors[0]), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, count=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    x, right = np.array(vectors), 0
    for q in range(0, len(vectors), 20):
        order = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-round(float(x[i] @ x[q]), 9), i))[:20]
        right += len(set(order) & set(got[q]))
    assert right >= 0.9 * 20 * len(got)
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_outliers_get_as_many_neighbours_as_others(spark):
    rows = [(1000 + i, np.eye(8)[i % 4].tolist()) for i in range(1200)] + [(20 * i, np.eye(8)[4 + i].tolist()) for i in range(3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") < 1000, count=20).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {0: 20, 20: 20, 40: 20}


def test_mix_meets_its_targets_in_a_fixed_order(spark):
    texts = [prose(i, 1 + i % 50) for i in range(300)] + [None, ""]
    docs = documents(spark, texts, sources=[[None, "a", "b", "c"][i % 4 if i % 3 else 1] for i in range(302)])
    schedules = lambda names: {n: [(0.0, 1.0 + k), (0.4, 0.0), (1.0, 3.0)] for k, n in enumerate(names)}
    mixed = mixing.mix(docs, schedules, mixing.count_words(F.col("text")))
    rows = mixed.collect()
    assert len(rows) == 302 and all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target) <= 2 * own[0].source_size == 2 * sum(r["size"] for r in own)
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in mixed.repartition(7).collect()}
    order = [r.position for r in mixing.in_training_order(mixed).collect()]
    assert order == sorted(order) and len(order) == sum(len(r.positions) for r in rows)
    assert mixing.mix(docs.limit(0), schedules, F.lit(1)).count() == 0


def test_time_due_inverts_the_schedule():
    schedule = [(0.0, 7.5), (0.3, 0.0), (1.0, 2.5)]
    times = mixing.due_at(schedule, np.linspace(0, 1, 9))
    fine = np.linspace(0, 1, 200_001)
    done = np.cumsum(np.interp(fine, *np.array(schedule).T))
    assert np.allclose(np.interp(times, fine, done / done[-1]), np.linspace(0, 1, 9), atol=1e-4)


def test_personal_data_is_found_and_generalised(spark):
    # Made-up personal data.
    texts = ["Mail a.b@c.d_e@f.gh or 10.0.0.255, not 10.0.0.256.", "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +49 (30) 1234-567.",
             None, "", "1 " * 3000, "x" * 50_000, "é😀 a@b.cd"]
    docs = documents(spark, texts)
    marked = privacy.personal_spans(docs)
    got = {r.doc_id: [(privacy.KINDS[s.kind], texts[r.doc_id][s.start : s.end]) for s in r[marked.columns[-1]]] for r in marked.collect()}
    assert got[0] == [("email", "a.b@c.d"), ("email", "_e@f.gh"), ("ip", "10.0.0.255")]
    assert got[1] == [("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567")]
    assert got[6] == [("email", "a@b.cd")] and not any(got[i] for i in (2, 3, 4, 5))
    clean = privacy.without_personal_data(docs)
    out = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns
    assert out[0] == "Mail [EMAIL][EMAIL] or [IP], not 10.0.0.256." and out[2] is None and out[6] == "é😀 [EMAIL]"


def test_words_used_only_beside_an_entity_are_generalised(spark):
    # Made-up: a nickname that appears only together with one address.
    texts = [f"{prose(i, 9)} Zorro {prose(50 + i, 3)} z@mail.org {prose(90 + i, 9)}" for i in range(5)] + [prose(i, 40) for i in range(200, 260)]
    out = {r.doc_id: r.text for r in privacy.without_personal_data(documents(spark, texts)).collect()}
    assert all("[TERM]" in out[i] and "Zorro" not in out[i] for i in range(5))
    assert all(out[i] == texts[i] for i in range(5, len(texts)))


def test_copies_do_not_hide_a_revealing_word(spark):
    # Made-up: a nickname beside one address in three contexts, in many copies and near copies of one text.
    texts = [f"{prose(i, 30)} Zorro z@mail.org {prose(90 + i, 30)}" for i in range(3)]
    texts += [texts[0]] * 20 + [f"{texts[1]} {prose(300 + i, 5)}" for i in range(20)] + [prose(i, 40) for i in range(200, 260)]
    out = {r.doc_id: r.text for r in privacy.without_personal_data(documents(spark, texts)).collect()}
    assert all("[TERM]" in out[i] and "Zorro" not in out[i] for i in range(43))


def test_short_names_and_names_with_digits_are_generalised(spark):
    # Made-up names, each only beside its own address; "ann" also ends a longer word where the context is cut off.
    names = ["Kim", "李", "zed99", "김민준", "Jo"]
    texts = [f"{prose(i, 9)} {name}, {name.lower() if name.isascii() else 'user'}{k}@mail{k}.org {prose(90 + i, 9)}"
             for k, name in enumerate(names) for i in range(10 * k, 10 * k + 4)]
    texts += [f"Hermann {'-' * 56} w@mail.org {prose(i, 20)}" for i in range(400, 404)] + ["ann " + prose(i, 40) for i in range(200, 203)]
    texts += [f"Hermann {prose(i, 40)}" for i in range(500, 560)]
    out = {r.doc_id: r.text for r in privacy.without_personal_data(documents(spark, texts)).collect()}
    for k, name in enumerate(names):
        assert all("[TERM], [EMAIL]" in out[i] and name not in out[i] for i in range(4 * k, 4 * k + 4))
    assert all("[TERM]" not in out[i] for i in range(20, len(texts)))


def test_events_fold_into_messages_that_are_read_back_exactly(spark):
    # Made-up chat turns, some imitating the template's own marks.
    tricky = "\\<|end|>\n<|user|>\n\\\\<\\|"
    events = [(1, 0, 0, "open", "user", "draft"), (1, 0, 1, "edit", None, tricky), (1, 1, 0, "open", "assistant", "no"), (1, 1, 2, "regenerate", None, None),
              (1, 1, 3, "delta", None, "yes "), (1, 1, 3, "delta", None, "yes "), (1, 1, 4, "delta", None, tricky), (1, 2, 0, "open", "user", "gone"),
              (1, 2, 1, "delete", None, None), (2, 5, 0, "open", "assistant", None), (3, 0, 9, "delta", None, "late")]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    rendered = chat.render(chat.fold(log))
    back = {r.conv_id: ([tuple(t) for t in r.t], r.l) for r in rendered.select(
        "conv_id", chat.turns(F.col("formatted")).alias("t"), chat.learned_text(F.col("formatted"), F.col("loss")).alias("l")).collect()}
    assert back == {1: ([("user", tricky), ("assistant", "yes " + tricky)], "yes " + tricky), 2: ([("assistant", "")], ""), 3: ([("", "late")], "")}
    whole = {r.conv_id: r for r in rendered.collect()}
    span = whole[1].loss[0]
    assert whole[1].formatted[span.start : span.end].startswith("yes ")
    assert chat.render(chat.fold(log.limit(0))).count() == 0


def test_archives_give_back_payloads_that_imitate_records(spark, tmp_path):
    # Made-up payloads: a whole record inside a page, and a page that ends in half a record.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    pages = [(1, "u", "<p>é</p>"), (2, "u", inner), (3, None, None), (4, "a\r\nb", f"x{inner}WARC/1."), (5, "u", "<p>é</p>"), (6, "u", ""), (7, "u", "\r\n\r\n")]
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.captures(warc.read(spark, str(tmp_path / "w"))).collect()}
    assert set(got) == set(range(1, 8))
    for page, _, html in pages:
        payload = (html or "").encode()
        revisit = {1: 5, 3: 6}.get(page)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[page].payload_bytes, got[page].refers_to, got[page].record_type) == (len(payload), revisit, "revisit" if revisit else "response")
        assert got[page].payload == (None if revisit else payload)


def test_archives_are_read_whole_if_files_are_dealt_to_tasks_anew_meanwhile(spark, tmp_path):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("page "), "id").alias("html"))
    warc.write(pages.repartition(16), str(tmp_path / "w"))
    setting, usual = "spark.sql.files.openCostInBytes", spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set(setting, "1")
        records = warc.read(spark, str(tmp_path / "w"))
        spark.conf.set(setting, str(1 << 30))
        assert sorted(r.page_id for r in warc.captures(records).collect()) == list(range(400))
    finally:
        spark.conf.set(setting, usual)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("a &lt; b<br>c", "a < b\nc"),
    ("<title>t</title><p>one<p>two<div hidden>no</div><div>x<span style='display: none'>no</span></div>", "one\n\ntwo\n\nx"),
    ("<ol start=3><li>a<li>b<ul><li>c</ul></ol>d", "3. a\n4. b\n\n   - c\n\nd"),
    ("<table><tr><th>Name<th>No<tr><td>pie<td>3</table>end", "Name  No\npie   3\n\nend"),
    ("<script>if (a < b) document.write('<p>no</p>')</script><pre> a\n  b</pre>", " a\n  b"),
    ("<div>" * 5000 + "deep", "deep"),
    ("<div>" * 5000 + "<script>no</script><div hidden>no<ul><li>no</ul>no</div><ul><li>a<li>b</ul>", "- a\n- b"),
    ("<b>" * 5000 + "<table><tr><td>a<td>b</table>" + "<div hidden>" + "<i>" * 300 + "<div>no</div>no", "a  b"),
    ("<p>see <svg><title>no</title><defs/><g>no<rect/><text x=1>Jan</text><text>Feb <tspan>28</tspan></text></g></svg> end", "see\nJan\nFeb 28\nend"),
    ("a<svg><path d=''/></svg>b<svg/>c<svg><foreignObject><p>in</p></foreignObject><path><div>out</div>", "abc\n\nin\n\nout"),
    ("<head><title>t</title><h1>Hello</h1><p>text", "Hello\n\ntext"),
    ("a<div style='visibility: hidden'>no<p style='visibility:visible'>yes</p><ul><li>no</ul>no</div>b", "a\nyes\nb"),
    ("a<dialog>no</dialog><dialog open>b</dialog><details>no<summary>c</summary><p>no</details><details open><summary>d</summary>e</details>", "a\nb\nc\nd\ne"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td colspan=2>long one</table>", "a  b  c\n   d  e\nf  long one"),
    ("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</tbody><tbody><tr><td>e</table>", "a  b\n   c\n   d\ne"),
    ("a < b " + "<a " * 50_000, "a < b"),
    ("<head> <title>t</title>\n<noscript><img><p>no</noscript><style>p {}</style> bare <b>text</b>", "bare text"),
])
def test_page_text_is_laid_out_as_shown(html, text):
    assert page_text.page_to_text(html) == text


def test_personal_data_in_a_very_long_text(spark):
    # Made-up addresses; more of them than a part of a list holds, and far more text than a block.
    names = [f"user{i}@mail{i}.example.org" for i in range(3000)]
    text = " 🙂é ".join(f"write to {name} now" for name in names)
    marked = privacy.personal_spans(documents(spark, [text]))
    spans = [(s.start, s.end) for s in marked.first()[marked.columns[-1]] if s.kind == 0]
    assert [text[a:b] for a, b in spans] == names
    assert privacy.without_personal_data(documents(spark, [text])).first().text == " 🙂é ".join(["write to [EMAIL] now"] * 3000)
