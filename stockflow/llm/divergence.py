"""Quality rules that compare a text's make-up with that of its language.

Base rules drop texts that are very short or mostly repeat themselves.  The
others are judged by two histograms: the classes of their characters, and the
common words of several languages.  References are the same histograms summed
over all documents of a language; the Jensen-Shannon distance (0 to 1) to them
must stay below a limit.  Texts with few words are too noisy for that and pass.

Everything is DataFrame expressions; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.columns import written

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = """
a and are as at be by for from in is it of on or that the this to was with
au avec dans de des du en est et la le les par pas pour que sur un une
auf das dem den der die ein eine für ist mit nicht sich und von zu
como con del el las los no para por se su y
""".split()

SPACE = r"[\x20\x09-\x0D]+"
COUNTED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "common"]
LEAST_WORDS = 50
LEAST_WORDS_COMPARED = 80
CHARACTER_LIMIT = 0.25
WORD_LIMIT = 0.80


def _removed(text: Column, pattern: str) -> Column:
    """How many characters match the pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs``, without the text, with counts over the whole text.

    Null counts as empty.  ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` serve the base rules; ``characters``
    and ``common`` are the histograms.  Columns with these names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, *COUNTED)]
    whole = F.col("__text")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*kept, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("__text"))
    split = split.select("*", F.filter(F.split(whole, SPACE), lambda w: w != "").alias("__words"), lines.alias("__lines"))
    words, n = F.col("__words"), F.size("__words")
    # A sorted list of triple hashes, each with its position in the low bits, brings equal triples together.
    # The last two entries hold fewer than three words and so equal no triple.
    split = split.withColumn("__bits", F.length(F.bin(n)))
    triples = F.expr("transform(__words, (w, i) -> shiftleft(xxhash64(w, get(__words, i + 1), get(__words, i + 2)), __bits) | i)")
    common = F.transform(F.filter(words, lambda w: w.isin(COMMON_WORDS)), lambda w: F.hash(w))
    # Few characters are neither lower-case letters nor of another script: these alone are told apart.
    rare = F.regexp_replace("__text", r"[^A-Z\p{Lu}0-9.,;:!?'\"()#*$%&|<>\x20\x09-\x0D-]+", "")
    split = split.select(*kept, n.cast("long").alias("n_words"), F.sort_array(triples).alias("__triples"), F.sort_array(common).alias("__common"),
                         "__bits", F.expr("shiftleft(1L, __bits) - 1").alias("__place"), rare.alias("__rare"), F.length(whole).alias("__length"),
                         (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"))
    again = F.expr("""filter(__triples, (x, k) -> shiftrightunsigned(x ^ get(__triples, k + 1), __bits) = 0
        or shiftrightunsigned(x ^ get(__triples, k - 1), __bits) = 0)""")
    covered = F.flatten(F.transform(F.transform(again, lambda x: x.bitwiseAND(F.col("__place"))), lambda i: F.array(i, i + 1, i + 2)))
    ends = F.expr("filter(transform(__common, (x, k) -> if(x <=> get(__common, k + 1), -1, k)), k -> k >= 0)")
    spaces, symbols, upper, digits, marks = (_removed(F.col("__rare"), p).cast("long") for p in (
        SPACE, r"[#*$%&|<>]+", r"\p{Lu}+", "[0-9]+", r"[.,;:!?'\"()-]+"))
    counted = split.select(
        *kept, "n_words", (F.col("__length") - spaces).alias("word_chars"), symbols.alias("n_symbols"), "n_dup_lines",
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
        "__length", upper.alias("__upper"), digits.alias("__digits"), marks.alias("__marks"), "__common", ends.alias("__ends"))
    runs = F.expr("transform(__ends, (e, k) -> named_struct('word', get(__common, e), 'n', e - coalesce(get(__ends, k - 1), -1)))")
    rest = F.col("word_chars") - F.col("n_symbols") - F.col("__upper") - F.col("__digits") - F.col("__marks")
    characters = F.array(*[F.greatest(c.cast("double"), F.lit(0.0)) for c in (
        rest, F.col("__upper"), F.col("__digits"), F.col("__marks"), F.col("n_symbols"), F.col("__length") - F.col("word_chars"))])
    # As a stored table: Spark would put these steps into whatever follows, and then repeat them for every word.
    return written(counted.select(*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", characters.alias("characters"),
                                  F.coalesce(runs, F.array().cast("array<struct<word:int,n:int>>")).alias("common")), "text-histograms")


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in triples that the text repeats."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def references(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """One row for each language, null included: shares of character classes and of common words.

    Texts that fail the base rules do not count.
    """
    good = measured.where(~base_failed())
    classes = [F.sum(F.get("characters", F.lit(i))).alias(f"c{i}") for i in range(6)]
    by_class = good.groupBy(lang).agg(*classes)
    total = sum((F.col(f"c{i}") for i in range(1, 6)), F.col("c0"))
    by_class = by_class.select(F.col(lang).alias("__lang"), F.array(*[F.col(f"c{i}") / total for i in range(6)]).alias("__characters"))
    by_word = good.select(lang, F.explode("common").alias("x")).groupBy(lang, "x.word").agg(F.sum("x.n").alias("n"))
    by_word = by_word.groupBy(F.col(lang).alias("__other")).agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("w"), F.sum("n").alias("t"))
    by_word = by_word.select("__other", F.transform_values("w", lambda _, n: n / F.col("t")).alias("__shares"))
    return by_class.join(by_word, F.col("__lang").eqNullSafe(F.col("__other")), "left").drop("__other")


def _half(p: Column, q: Column) -> Column:
    """p's share of the divergence from the mean of p and q, in bits."""
    return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)


def _sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)


def judge(measured: DataFrame, reference: DataFrame, lang: str = "lang", character_limit: float = CHARACTER_LIMIT,
          word_limit: float = WORD_LIMIT, least_words: int = LEAST_WORDS_COMPARED) -> DataFrame:
    """Measured documents with ``base_failed``, both distances, and ``kept``.

    A language without a reference gives null distances, which pass.
    """
    joined = measured.join(reference, F.col(lang).eqNullSafe(F.col("__lang")), "left")
    size = F.greatest(_sum(F.col("characters")), F.lit(1.0))
    characters = _sum(F.zip_with("characters", "__characters", lambda n, q: _half(n / size, q) + _half(q, n / size))) / 2
    seen = F.aggregate("common", F.lit(0), lambda a, x: a + x["n"])
    # Words that the text lacks give half their share in the reference each, so only those it has are looked up.
    pairs = F.transform("common", lambda x: F.struct((x["n"] / seen).alias("p"), F.coalesce(F.try_element_at("__shares", x["word"]), F.lit(0.0)).alias("q")))
    words = (_sum(F.transform(pairs, lambda x: _half(x["p"], x["q"]) + _half(x["q"], x["p"]) - x["q"])) + 1) / 2
    out = joined.withColumns({
        "character_distance": F.sqrt(F.greatest(characters, F.lit(0.0))),
        "word_distance": F.when(F.col("__shares").isNotNull(), F.when(seen > 0, F.sqrt(F.greatest(words, F.lit(0.0)))).otherwise(1.0)),
        "base_failed": base_failed()})
    far = (F.coalesce("character_distance", F.lit(0.0)) > character_limit) | (F.coalesce("word_distance", F.lit(0.0)) > word_limit)
    return out.withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < least_words) | ~far)).drop(
        "__lang", "__characters", "__shares", "characters", "common")


def document_rules(spark, base_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "lang", "text")
    measured = measure(docs)
    return judge(measured, references(measured)).drop("lang")
