"""Personal data in texts, and the words that would give it away.

Four kinds of personal data are found by pattern. A word reveals an entity, or that there is one
of its kind, when the corpus shows them in the same texts far more often than apart: knowing the
word then tells most of what the entity would have told. Such words are found from counts over
all texts and taken out wherever a document with the entity has them.

Everything is a DataFrame expression. Words are paired with the kinds of entity in their text and
with the values that several texts hold; no document is compared with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import documents, let, stored

# Possessive parts and the look-behind keep long runs without a match linear; \G lets a match
# start where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A document can only hold a kind of which it has these characters.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
TERM = "term"
# A word of letters between white space or punctuation; below four letters only names, which
# start with a capital.
TERM_PATTERN = r"""(?<![^\s(\["'“‘])(?=\p{Lu}|\p{L}{4})\p{L}++(?:['’-]\p{L}++)*+(?=[.,;:!?)\]"'”’]*+(?!\S))"""
# A word reveals an entity if it is with it in this many texts, in this part of the texts that
# have the word, and tells this many bits about it.
MIN_TOGETHER = 3
MIN_SHARE = 0.5
MIN_BITS = 3.0
_BLOCK = 256


def _running(lengths: Column) -> Column:
    """Running sums. Blocks keep the appends linear for arrays of any length."""
    append = lambda xs, first: F.slice(F.aggregate(xs, F.array(first), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x))), 2, 1 << 30)
    zero = F.lit(0).cast("long")
    total = lambda xs: F.aggregate(xs, zero, lambda a, b: a + b)

    def joined(blocks: Column) -> Column:
        before = F.concat(F.array(zero), append(F.transform(blocks, total), zero))
        return let(before, lambda b: F.flatten(F.transform(blocks, lambda xs, i: append(xs, F.get(b, i)))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(_BLOCK))
    return let(F.transform(starts, lambda i: F.slice(lengths, i, _BLOCK)), joined)


def located(text: Column, pattern: str) -> Column:
    """Matches as ``(start, end, value)``, in code points."""

    def place(gaps: Column, found: Column) -> Column:
        ends = _running(F.transform(found, lambda m, i: (F.length(m) + F.length(F.get(gaps, i))).cast("long")))
        span = lambda m, i, e: F.struct(
            (F.get(e, i) - F.length(m)).alias("start"),
            F.get(e, i).alias("end"),
            m.alias("value"),
        )
        return let(ends, lambda e: F.transform(found, lambda m, i: span(m, i, e)))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(matches, lambda found: F.when(F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: place(gaps, found))).otherwise(F.array()))


def _luhn(digits: Column) -> Column:
    def value(d: Column, i: Column) -> Column:
        twice = d.cast("int") * 2
        return F.when(i % 2 == 0, d.cast("int")).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    each = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        small = lambda part: let(F.ltrim(part, F.lit("0")), lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return let(digits, lambda d: F.when(F.length(d).between(16, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def entities(text: Column) -> Column:
    """All personal data of a text as ``(kind, start, end, value)``, by kind, then start."""
    text = F.coalesce(text, F.lit(""))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")

    def of(kind: str) -> Column:
        valid = F.filter(located(text, PATTERNS[kind]), lambda x: _valid(kind, x["value"]))
        named = F.transform(valid, lambda x: F.struct(F.lit(kind).alias("kind"), *(x[c].alias(c) for c in ("start", "end", "value"))))
        return F.when(F.contains(text, F.lit(NEEDED[kind])), named).otherwise(empty)

    return F.concat(*map(of, PATTERNS))


def revealing_terms(found: DataFrame) -> DataFrame:
    """``version, telling``: for each text, the words that reveal its entities, in lower case.

    ``found`` has ``version, entities, words`` and is read once. Equal texts count once.
    """
    value = lambda e: F.concat_ws(":", e["kind"], F.lower(e["value"]))
    kinds, values = F.array_distinct("entities.kind").alias("kinds"), F.array_distinct(F.transform("entities", value)).alias("values")
    texts = stored(found.select("version", kinds, values, "words").dropDuplicates(["version"]), "texts")
    holding = texts.filter(F.size("kinds") > 0)
    # Values that too few texts hold are covered by their kind alone.
    held = holding.select("version", F.explode("values").alias("entity"))
    common = stored(held.groupBy("entity").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_TOGETHER).select("entity"), "common-values")
    of_value = held.join(common, "entity").groupBy("version").agg(F.collect_list("entity").alias("common"))
    known = holding.join(of_value, "version", "left").select("version", F.concat("kinds", F.coalesce("common", F.array().cast("array<string>"))).alias("known"), "words")
    known = stored(known, "known-entities")
    holders = known.select(F.explode("known").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    together = known.select("known", F.explode("words").alias("term")).select(F.explode("known").alias("entity"), "term").groupBy("entity", "term").agg(F.count("*").alias("n_both"))
    used = texts.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    bits = F.log2(F.col("n_both") * F.lit(float(texts.count())) / (F.col("n_term") * F.col("n_entity")))
    often = together.filter(F.col("n_both") >= MIN_TOGETHER).join(used, "term").filter(F.col("n_both") >= MIN_SHARE * F.col("n_term"))
    telling = often.join(holders, "entity").filter(bits >= MIN_BITS).groupBy("term").agg(F.collect_list("entity").alias("told"))
    telling = stored(telling, "telling-words")
    each = known.select("version", "known", F.explode("words").alias("term")).join(telling, "term").filter(F.arrays_overlap("known", "told"))
    return each.groupBy("version").agg(F.collect_list("term").alias("telling"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, entities, terms`` for every row of ``docs``.

    ``entities`` is described at :func:`entities`; ``terms`` are ``(start, end)`` spans of words
    that reveal them, never null. Null texts count as empty; equal texts are counted as one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    used = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), F.lit(0)), F.lower))
    version = F.xxhash64(text).alias("version")
    found = docs.select(version, entities(text).alias("entities"), used.alias("words"))
    telling = stored(revealing_terms(found), "telling")
    # Only texts that hold telling words are searched for their places.
    rows = docs.select(F.col(id_col), text.alias("_text"), version).join(telling, "version", "left")
    place = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))
    places = F.transform(F.filter(located(F.col("_text"), TERM_PATTERN), lambda x: F.array_contains("telling", F.lower(x["value"]))), place)
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return rows.select(id_col, entities(F.col("_text")).alias("entities"), F.when(F.col("telling").isNotNull(), places).otherwise(none).alias("terms"))


def sanitised(text: Column, found: Column, terms: Column) -> Column:
    """``text`` with entities generalised to their kind in brackets and revealing words removed."""
    span = lambda x, tag: F.struct(x["start"].alias("start"), x["end"].alias("end"), tag.alias("tag"))
    spans = F.sort_array(F.concat(F.transform(found, lambda x: span(x, F.concat(F.lit("["), x["kind"], F.lit("]")))), F.transform(terms, lambda x: span(x, F.lit("")))))
    cut = lambda a, b: F.substring(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    step = lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        F.when(x["start"] < s["at"], s["out"]).otherwise(F.concat(s["out"], cut(s["at"], x["start"]), x["tag"])).alias("out"),
    )
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), 1 << 30)))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document of table ``documents``.

    Spans read ``kind:start:end`` and are joined by commas; ``base_sha256`` leaves out the words
    found through the corpus.
    """
    found = find_personal_data(documents(spark, folder))
    write = lambda kind, x: F.concat_ws(":", kind, x["start"].cast("string"), x["end"].cast("string"))
    base = F.transform("entities", lambda x: write(x["kind"], x))
    terms = F.transform("terms", lambda x: write(F.lit(TERM), x))
    count = lambda kind: F.size(F.filter("entities", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(base, terms), ",").alias("spans"))
