"""Personal data: patterns, and terms that give a protected value away.

Patterns find e-mail and IP addresses, card and phone numbers.  These values are
the protected entities.  A term that the corpus shows mostly beside one entity
reveals it even where the value itself is missing: the share of the term's
occurrences that stand next to the entity is how much it discloses.  Terms over
one threshold are generalised to a placeholder, over a higher one removed.

A term needs several different neighbourhoods with the entity, so a page that was
crawled a thousand times does not alone make its words look revealing.  The share
itself counts all texts, copies too, above and below the line.

Everything is DataFrame expressions.  A span is (kind, start, end) in code
points, with the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.columns import written

# Kinds in the order that breaks ties between spans that start together.
# A "term" is generalised, a "removed" one leaves nothing.
KINDS = ["email", "ip", "card", "phone", "term", "removed"]

# Possessive quantifiers and look-behinds find the same matches without trying again inside a run that failed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character that every match holds; texts without it are not searched.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_IP = r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$"

NEIGHBOURS = 4
LEAST_CONTEXTS = 3
GENERALISE_FROM = 0.5
REMOVE_FROM = 0.9
_SPACE = r"[\x20\x09-\x0D]+"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(_IP),
    "card": lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def _placed(found: Column, between: Column, kind: Column) -> Column:
    """Spans of all matches, from the matches and the text between them."""
    lengths = F.zip_with(between, found, lambda b, m: F.struct(F.length(b).alias("skip"), F.length(m).alias("size"), m.alias("value")))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["skip"]
        span = F.struct(start.alias("start"), kind.alias("kind"), (start + x["size"]).alias("end"), x["value"].alias("value"))
        return F.struct((start + x["size"]).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # What follows the last match has no match beside it.
    return F.aggregate(F.filter(lengths, lambda x: x["size"].isNotNull()), none, step, lambda done: done["spans"])


def _passed(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: CHECKS[kind](s["value"]))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def find_patterns(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: all pattern matches that pass their check, by start.

    Null counts as empty.  A column named ``spans`` is replaced.
    """
    docs = docs.drop("spans").withColumns({f"__{k}": F.when(F.contains(text, F.lit(NEEDED[k])), F.regexp_extract_all(text, F.lit(p), F.lit(0)))
                                           for k, p in PATTERNS.items()})
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    spans = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        passed = _passed(_placed(F.col(f"__{kind}"), F.split(text, pattern), F.lit(i)), kind)
        spans.append(F.when(F.exists(f"__{kind}", CHECKS[kind]), passed).otherwise(none))
    return docs.withColumn("spans", F.array_sort(F.concat(*spans))).drop(*[f"__{k}" for k in PATTERNS])


def _terms(text: Column) -> Column:
    """The different terms of a text: runs of at least three letters or digits, not all digits."""
    return F.array_distinct(F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: (F.length(w) >= 3) & (F.length(F.ltrim(w, F.lit("0123456789"))) > 0)))


def _words_beside(text: Column, span: Column) -> Column:
    """The four words on each side of a span."""
    def nearest(side: Column, near: Column, turned: bool) -> Column:
        words = lambda part: F.filter(F.split(part, _SPACE), lambda w: w != "")
        # Few characters hold four whole words as a rule; where they don't, the whole side is read.
        found = F.when((F.size(words(near)) > NEIGHBOURS) | (F.length(near) == F.length(side)), words(near)).otherwise(words(side))
        return F.slice(F.reverse(found) if turned else found, 1, NEIGHBOURS)

    before, after = F.substring(text, F.lit(1), span["start"]), F.substring(text, span["end"] + 1, F.length(text))
    left = nearest(before, F.substring(text, F.greatest(span["start"] - 200, F.lit(0)) + 1, F.least(span["start"], F.lit(200))), True)
    return F.array_join(F.concat(left, nearest(after, F.substring(text, span["end"] + 1, F.lit(200)), False)), " ")


def terms_beside(found: DataFrame, text: str = "text", least_contexts: int = LEAST_CONTEXTS, least: float = GENERALISE_FROM) -> DataFrame:
    """``term`` and ``n``: how many texts show it beside the entity it meets most.

    Only entities count that the term meets in ``least_contexts`` different
    neighbourhoods of four words on each side.  Terms are left out if even among
    the texts that show them beside any entity, the share of ``n`` is below ``least``.
    """
    near = found.where(F.size("spans") > 0).select(F.transform("spans", lambda s: F.struct(s["value"].alias("entity"), _words_beside(F.col(text), s).alias("words"))).alias("near"))
    places = near.select(F.explode("near").alias("x")).select("x.entity", "x.words").distinct()
    contexts = places.select("entity", F.explode(_terms(F.col("words"))).alias("term"), F.lit(1).alias("context"), F.lit(0).alias("text"))
    pairs = F.flatten(F.transform("near", lambda x: F.transform(_terms(x["words"]), lambda t: F.struct(x["entity"].alias("entity"), t.alias("term")))))
    # Without an entity, a term counts once for each text that shows it beside any.
    pairs = F.array_distinct(F.concat(pairs, F.transform(pairs, lambda x: F.struct(F.lit(None).cast("string").alias("entity"), x["term"].alias("term")))))
    texts = near.select(F.explode(pairs).alias("x")).select("x.entity", "x.term", F.lit(0).alias("context"), F.lit(1).alias("text"))
    beside = contexts.unionByName(texts).groupBy("term", "entity").agg(F.sum("context").alias("contexts"), F.sum("text").alias("texts"))
    best = beside.groupBy("term").agg(F.max(F.when(F.col("contexts") >= least_contexts, F.col("texts"))).alias("n"),
                                      F.max(F.when(F.col("entity").isNull(), F.col("texts"))).alias("all"))
    return best.where(F.col("n") >= least * F.col("all")).select("term", "n")


def disclosures(found: DataFrame, key: str = "doc_id", text: str = "text", least_contexts: int = LEAST_CONTEXTS, least: float = GENERALISE_FROM) -> DataFrame:
    """Where terms that reveal an entity occur: ``key``, ``term`` and ``disclosure``, from ``least`` up.

    Disclosure is the share of the term's texts, in the whole corpus, that show
    it beside the entity: the probability of the entity given the term.
    """
    # As stored tables, both lists have a known size, so Spark need not shuffle all words to join a few terms.
    beside = written(terms_beside(found, text, least_contexts, least), "terms-beside")
    texts = found.select(key, F.explode(_terms(F.col(text))).alias("term"))
    total = texts.select("term").join(beside, "term").groupBy("term").agg(F.least(F.first("n") / F.count("*"), F.lit(1.0)).alias("disclosure"))
    return texts.join(written(total.where(F.col("disclosure") >= least), "revealing-terms"), "term").select(key, "term", "disclosure")


def add_terms(found: DataFrame, disclosed: DataFrame, key: str = "doc_id", text: str = "text",
              generalise_from: float = GENERALISE_FROM, remove_from: float = REMOVE_FROM) -> DataFrame:
    """``found`` with the spans of revealing terms added, wherever they occur outside other spans."""
    listed = disclosed.where(F.col("disclosure") >= generalise_from).groupBy(F.col(key).alias("__key")).agg(
        F.array_sort(F.collect_set("term")).alias("__terms"),
        F.collect_set(F.when(F.col("disclosure") >= remove_from, F.col("term"))).alias("__removed"))
    joined = found.join(listed, F.col(key).eqNullSafe(F.col("__key")), "left")
    # Terms hold letters and digits only, so they are their own pattern.
    either = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("__terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    placed = _placed(F.regexp_extract_all(text, either, F.lit(0)), F.split(text, either), F.lit(KINDS.index("term")))
    outside = F.filter(placed, lambda x: ~F.exists("spans", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))
    ranked = F.transform(outside, lambda x: x.withField("kind", F.when(F.array_contains("__removed", x["value"]), KINDS.index("removed")).otherwise(x["kind"])))
    return joined.withColumn("spans", F.when(F.col("__terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", ranked)))).drop("__key", "__terms", "__removed")


def written_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """``found`` without ``spans``, each of them replaced in the text by its kind in brackets, or by nothing.

    Of overlapping spans, the first gives its name to all.
    """
    kinds = F.array(*[F.lit("" if k == "removed" else f"[{k.upper()}]") for k in KINDS])
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        fresh = F.array(F.substring(F.col(text), done["at"] + 1, s["start"] - done["at"]), F.get(kinds, s["kind"]))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], F.concat(done["parts"], fresh)).otherwise(done["parts"]).alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(F.col(text), done["at"] + 1, F.length(text)))

    return found.withColumn(text, F.when(F.size("spans") > 0, F.aggregate("spans", begin, step, finish)).otherwise(F.col(text))).drop("spans")


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all spans of personal data, those of revealing terms included."""
    found = written(find_patterns(docs, text), "personal-data")
    return add_terms(found, written(disclosures(found, key, text), "disclosures"), key, text)


def document_privacy(spark, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] < len(PATTERNS))
    counts = [_count(spans, kind).alias(f"n_{kind}") for kind in PATTERNS]
    return sanitise(docs).select("doc_id", *counts, F.sha2(written_spans(base).cast("binary"), 256).alias("base_sha256"), written_spans(spans).alias("spans"))
