"""Removing personal data, and the words that would give it away.

Emails, addresses, card and phone numbers are found by pattern. A word that the
corpus uses almost only beside one of them reveals it just as well. How much it
reveals is measured by information: the pointwise mutual information of word
and entity as a share of the entity's own information (1: the word tells the
entity exactly, 0: it tells nothing). Words above a threshold are generalised
too. Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import free_name, stored

# Possessive repeats and the conditions on the first character keep matching linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*+"
WORD = r"[\p{L}\p{M}\p{N}]"
KINDS = ("email", "ip", "card", "phone", "term")
PART = 256  # items appended one by one to a list before it joins the others
BLOCK = 1024  # characters; long texts are read in blocks, so that a span deep inside one costs no more than the first


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once a row, also where `use` reads it for every item of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _listed(
    items: Column, item_type: str, add: Callable[[Column, Column], Column], finish: Callable[[Column], Column]
) -> Column:
    """`finish(done)` after `add(done, item)` for every item; `done` has a place `at` (first 0) and a list `out` of `item_type`.

    Appending copies a list, so the list is built in parts of `PART` items and its time does not grow with its square.
    """
    def begun(at: Column, kind: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(kind).alias("out"))

    def parts(held: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(held), F.lit(1)), F.lit(PART))

        def add_part(done: Column, start: Column) -> Column:
            def kept(part: Column) -> Column:
                return F.struct(part["at"].alias("at"), F.array_append(done["out"], part["out"]).alias("out"))

            return F.aggregate(F.slice(held, start, PART), begun(done["at"], f"array<{item_type}>"), add, kept)

        def whole(done: Column) -> Column:
            return finish(F.struct(done["at"].alias("at"), F.flatten(done["out"]).alias("out")))

        return F.aggregate(starts, begun(F.lit(0), f"array<array<{item_type}>>"), add_part, whole)

    return _with(items, parts)


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda found: F.lit(True)) -> Column:
    """Array of (found, start, end) of a pattern's matches that are `wanted`, from left to right, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        return F.zip_with(found, gaps, lambda f, g: F.struct(f.alias("found"), F.length(g).alias("gap")))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.length(x["found"])
        item = F.struct(x["found"].alias("found"), start.alias("start"), end.alias("end"))
        out = F.when(wanted(x["found"]), F.array_append(done["out"], item)).otherwise(done["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    return _listed(_with(found, placed), "struct<found: string, start: int, end: int>", add, lambda done: done["out"])


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _is_ip(x: Column) -> Column:
    return F.forall(F.split(x, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))


def _is_card(x: Column) -> Column:
    return F.length(_digits(x)).between(12, 19) & F.call_function("luhn_check", _digits(x))


def _is_phone(x: Column) -> Column:
    return F.length(_digits(x)).between(9, 15)


def _on_found(check: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda match: check(match["found"])


def _spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"], F.lit(kind).alias("kind"), m["end"], m["found"]))


def entities(text: Column) -> Column:
    """Array of (found, start, end, kind) of personal data, by start and then kind (its place in `KINDS`).

    Kinds are searched for on their own and may overlap. A match that fails its
    check (parts of an address, check digit, number of digits) is dropped.
    """
    searches = (
        (EMAIL, F.contains(text, F.lit("@")), lambda m: F.lit(True)),
        (IP, F.contains(text, F.lit(".")), _is_ip),
        (CARD, F.lit(True), _is_card),
        (PHONE, F.contains(text, F.lit("+")), _is_phone),
    )
    found = [
        F.when(worth, _spans(F.filter(matches(text, pattern), _on_found(check)), kind))
        for kind, (pattern, worth, check) in enumerate(searches)
    ]
    none = F.array().cast("array<struct<start: int, kind: int, end: int, found: string>>")
    return F.array_sort(F.concat(*(F.coalesce(f, none) for f in found)))


def _blocks(text: Column) -> Column:
    """The text cut into blocks of `BLOCK` code points."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def _cut(blocks: Column, start: Column, length: Column) -> Column:
    """`length` characters of the text behind `_blocks` from `start` (0: the first), without reading it from its beginning."""
    first = F.floor(start / BLOCK).cast("int")
    last = F.floor((start + F.greatest(length, F.lit(0))) / BLOCK).cast("int")
    return F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), (start % BLOCK + 1).cast("int"), length)


def _filled(text: Column, spans: Column, fill: Callable[[Column, Column], Column]) -> Column:
    """The text with `fill(at, span)` for every span, where `at` is the end of those before it."""
    def joined(blocks: Column) -> Column:
        def add(done: Column, s: Column) -> Column:
            piece = F.concat(_cut(blocks, done["at"], s["start"] - done["at"]), fill(done["at"], s))
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.array_append(done["out"], piece).alias("out"))

        def rest(done: Column) -> Column:
            return F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))

        return _listed(spans, "string", add, rest)

    return F.when(F.size(spans) > 0, _with(_blocks(text), joined)).otherwise(text)


def blanked(text: Column, spans: Column) -> Column:
    """The text with blanks for every character inside a span, so that all others keep their places."""
    return _filled(text, spans, lambda at, s: F.repeat(F.lit(" "), s["end"] - F.greatest(at, s["start"])))


def revealing_terms(docs: DataFrame, least_share: float = 0.9, least_contexts: int = 3, reach: int = 60) -> DataFrame:
    """(text_key, terms): the words of each text that reveal personal data elsewhere or there.

    `docs` has text_key and text, one row per document, and entities as `entities` gives them.
    Words are runs of letters and digits of any length outside the entities.
    Context is `reach` characters on either side. Equal contexts count once, so
    copies prove nothing; a word needs `least_contexts` different ones beside
    the same entity. How much it tells is then a matter of distinct texts: those
    with the word beside the entity, of all that have the word.
    """
    docs = docs.withColumn("plain", blanked(F.col("text"), F.col("entities")))

    def around(blocks: Column, e: Column, more: int = 0) -> tuple[Column, Column]:
        before = _cut(blocks, F.greatest(F.lit(0), e["start"] - reach), F.least(e["start"], F.lit(reach)) + more)
        return before, _cut(blocks, e["end"] + more, F.lit(reach + more))

    def context(held: Column, e: Column) -> Column:
        # One character more on either side, or a blank at the text's end, tells whether the outermost word is whole.
        before, after = around(held["plain"], e, 1)
        whole = F.concat_ws(" ", F.regexp_replace(before, f"^{WORD}+", ""), F.regexp_replace(after, f"(?<!{WORD}){WORD}++$", ""))
        terms = F.array_distinct(F.regexp_extract_all(F.lower(whole), F.lit(TERM), F.lit(0)))
        seen = F.xxhash64(F.lower(F.concat_ws(" ", *around(held["text"], e))))
        return F.struct(e["found"].alias("entity"), seen.alias("context"), terms.alias("terms"))

    both = F.struct(
        _blocks(F.concat(F.lit(" "), F.col("plain"), F.lit(" "))).alias("plain"), _blocks(F.col("text")).alias("text")
    )
    contexts = _with(both, lambda held: F.transform("entities", lambda e: context(held, e)))
    beside = docs.where(F.size("entities") > 0).select("text_key", F.explode(contexts).alias("c"))
    words = stored(beside.select("text_key", "c.entity", "c.context", F.explode("c.terms").alias("term")), "contexts")

    documents = F.broadcast(docs.agg(F.count_distinct("text_key").alias("documents")))
    information = F.log(F.greatest(F.col("documents") / F.col("together"), F.lit(2.0)))
    told = (information + F.log(F.least(F.lit(1.0), F.col("together") / F.col("uses")))) / information
    together = words.groupBy("entity", "term").agg(
        F.count_distinct("context").alias("contexts"), F.count_distinct("text_key").alias("together")
    )
    together = together.where(F.col("contexts") >= least_contexts).drop("contexts")
    # A word is used at least in the texts seen here; those that tell too little even so need no look at the corpus.
    seen = words.select("text_key", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    together = together.join(seen, "term").crossJoin(documents).where(told >= least_share).drop("uses")
    together = stored(together, "terms")
    used = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("plain"), F.lit(TERM), F.lit(0))))
    uses = stored(
        docs.select("text_key", used.alias("term")).join(together.select("term").distinct(), "term", "left_semi"), "uses"
    )
    counted = uses.groupBy("term").agg(F.count_distinct("text_key").alias("uses"))
    revealing = together.join(counted, "term").where(told >= least_share).select("term").distinct()
    return uses.join(revealing, "term").groupBy("text_key").agg(F.collect_set("term").alias("terms"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """`docs` (any columns, text among them) with a last column: array of (start, kind, end, found).

    Spans are in code points, end exclusive, in order of start and kind; kind
    is a place in `KINDS`. Null and empty texts have none.
    """
    key, terms, spans = (free_name(docs, n) for n in ("text_key", "terms", "spans"))
    text = F.coalesce("text", F.lit(""))
    # Every text is searched once; all later steps read the spans found then.
    marked = stored(docs.withColumn(key, F.xxhash64("text")).withColumn(spans, entities(text)), "entities")
    own = marked.select(F.col(key).alias("text_key"), text.alias("text"), F.col(spans).alias("entities"))
    found = stored(revealing_terms(own), "revealing").select(F.col("text_key").alias(key), F.col("terms").alias(terms))
    joined = marked.join(found, key, "left")
    uses = matches(blanked(text, F.col(spans)), TERM, lambda found: F.array_contains(F.col(terms), F.lower(found)))
    both = F.array_sort(F.concat(F.col(spans), _spans(uses, KINDS.index("term"))))
    return joined.withColumn(spans, F.when(F.col(terms).isNull(), F.col(spans)).otherwise(both)).drop(key, terms)


def generalised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    labels = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    return _filled(text, spans, lambda at, s: F.when(s["start"] >= at, F.get(labels, s["kind"])).otherwise(""))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with personal data and revealing words generalised in `text`; n_chars, if there, is counted anew."""
    marked = personal_spans(docs)
    spans = marked.columns[-1]
    out = marked.withColumn("text", generalised(F.col("text"), F.col(spans))).drop(spans)
    return out.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else out
