"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Two documents link when their sets of n-grams (shingles) overlap by at least
``percent`` of their union.  The join works on prefixes: with the shingles of
all documents in one common order, rarest first, two linked documents have one in
common among the first few of each.

1. Documents whose shingles are mostly found nowhere else have no partner and
   leave.  Documents with equal sets become one class.
2. Classes with an equal prefix and size become one group; only groups meet.  Each
   group is first compared with the most typical ones that share a shingle with it.
   What links there is connected, so pairs inside a cluster are never made.
3. Groups that are still apart meet on shared prefix shingles.  A pair is left out
   if the places of the shingle show that too little can be shared.  The others are
   expanded to their members and verified on whole sets.

No link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from stockflow.llm.columns import WorkTables, hash_filter, may_hold, most_frequent
from stockflow.llm.words import TextSlice, mix, range_hashes, slices

# The list of frequent shingles is bounded (4 MB); leaving some out costs time, never links.
MOST_FREQUENT = 1 << 19
# Largest filter for shingles that occur again (32 MB); smaller inputs get smaller ones.  A full one costs time, never links.
MOST_CELLS = 1 << 28
# Typical groups kept for each shingle.
HUBS = 3


def shingles(part: TextSlice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different n-grams: text numbers, ascending, and hashes.

    A text with fewer than n words has its whole sequence; one without words, nothing.
    """
    hashes, of_word = part.hashes(lower=True), part.text_of_word()
    first = part.windows(n)
    short = np.flatnonzero((part.n_words() > 0) & (part.n_words() < n))
    starts = np.concatenate([first, part.word_at[short]])
    ends = np.concatenate([first + n, part.word_at[short + 1]])
    texts, found = np.concatenate([of_word[first], short]), range_hashes(hashes, starts, ends)
    order = np.lexsort((found, texts))
    texts, found = texts[order], found[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (found[1:] != found[:-1])
    return texts[new], found[new]


def _counts(texts: DataFrame, find, where: str) -> DataFrame:
    """``hash`` and number ``n`` of what ``find`` gets from the one column of ``texts``; it is counted within batches first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *find(batch.column(0))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(where)


def _fitting_filter(counted: DataFrame) -> np.ndarray:
    """A filter for the hashes of ``counted`` with sixteen cells for each, up to ``MOST_CELLS``."""
    cells = 1 << max(20, int(16 * counted.count()).bit_length())
    return hash_filter(counted, min(cells, MOST_CELLS))


def _least_common(n: Column, m: Column, percent: int) -> Column:
    """Shingles that sets of sizes n and m must share to link."""
    return F.ceil(percent * (n + m) / (100.0 + percent) - 1e-9)


def sign(docs: DataFrame, text: str, n: int, percent: int, tables: WorkTables) -> DataFrame:
    """Per row of ``docs``: all its columns but ``text``, ``size`` and ``print`` of its shingle set, and the ``set``.

    The set is null where so many shingles are found nowhere else that no other
    text can link.  This is judged on a part of all hashes, the lowest ones.
    """
    early = np.uint64(int(min(1.0, 2.5 * (1 - percent / 100)) * (2 ** 64 - 1)))
    texts = docs.select(F.col(text).cast("string").alias("__text"))
    repeated = tables.written(_counts(texts, lambda column: [x[x <= early] for x in (shingles(part, n)[1] for part in slices(column))], "n > 1"), "repeated-shingles")
    again = _fitting_filter(repeated)
    names = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(batch.num_columns - 1)):
                of, found = shingles(part, n)
                size = np.bincount(of, minlength=len(part))
                alone = np.bincount(of[(found <= early) & ~may_hold(again, found)], minlength=len(part))
                able = (size > 0) & (alone <= size - -(-percent * size // 100))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found), dtype=np.uint64)])
                ends = np.cumsum(size)
                held = np.concatenate([[0], np.cumsum(np.where(able, size, 0))]).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(held), pa.array(found[np.repeat(able, size)].view(np.int64)), mask=pa.array(~able))
                own = [c.slice(part.first, len(part)) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*own, pa.array(size), pa.array((sums[ends] - sums[ends - size]).view(np.int64)), sets], [*names, "size", "print", "set"])

    schema = docs.select(*names).schema.add("size", "long").add("print", "long").add("set", ArrayType(LongType()))
    return docs.select(*names, F.col(text).cast("string")).mapInArrow(run, schema)


def prefixes(sets: DataFrame, percent: int, tables: WorkTables) -> DataFrame:
    """Per row of ``sets`` (head, size, set): ``head``, ``size``, number ``alone`` of shingles that no other set has, and the ``prefix`` after them.

    The common order has shingles of one set first, then those that occur again,
    and the most frequent at the end.
    """
    def values(column: pa.Array) -> list[np.ndarray]:
        return [column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)]

    repeated = tables.written(_counts(sets.select("set"), values, "n > 1"), "shared-shingles")
    again = _fitting_filter(repeated)
    most, counts = most_frequent(repeated, "hash", MOST_FREQUENT)
    frequent = most[np.lexsort((most, counts))].view(np.uint64)
    by_hash = np.argsort(frequent)
    known = frequent[by_hash]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = values(batch.column(2))[0], batch.column(1).to_numpy()
            of = np.repeat(np.arange(len(size)), size)
            place = found >> np.uint64(2) | may_hold(again, found).astype(np.uint64) << np.uint64(62)
            if len(known):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                place = np.where(known[at] == found, by_hash[at].astype(np.uint64) | np.uint64(2 << 62), place)
            order = np.lexsort((place, of))
            shared = place[order] >> np.uint64(62) > 0
            alone = size - np.bincount(of[shared], minlength=len(size))
            rank = np.arange(len(found)) - np.repeat(np.cumsum(size) - size, size)
            kept = shared & (rank <= np.repeat(size - -(-percent * size // 100), size))
            length = np.concatenate([[0], np.cumsum(np.bincount(of[kept], minlength=len(size)))]).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(length), pa.array(found[order][kept].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alone), prefix], ["head", "size", "alone", "prefix"])

    return sets.select("head", "size", "set").mapInArrow(run, "head long, size long, alone long, prefix array<long>")


def _verified(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) of heads whose whole sets link."""
    both = pairs.join(sets.select(F.col("head").alias("a"), F.col("set").alias("x")), "a").join(sets.select(F.col("head").alias("b"), F.col("set").alias("y")), "b")
    return both.where(F.size(F.array_intersect("x", "y")) >= _least_common(F.size("x"), F.size("y"), percent)).select("a", "b")


def components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """``id`` and smallest connected ``component`` of every node of ``links`` (a, b).

    Alternates between linking larger and smaller neighbours to the smallest one;
    the number of steps grows with the logarithm of the longest chain.
    """
    links = tables.written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        ways = links.union(links.select("b", "a"))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = ways.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        after = tables.written(small.select("a", F.col("m").alias("b")).union(small.select("b", "m")).where("a <> b").distinct(), "links")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            nodes = after.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return nodes.union(after.select("b", "b")).distinct()
        links = after


def _typical(groups: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """For each group ``gid`` a few typical heads, ``hub``, that may link with its members."""
    # A text with few shingles of its own is the likely source of its copies.
    orders = [F.struct("alone", F.xxhash64("rep").alias("order"), "rep", "size", "at"), *[F.struct(F.xxhash64("rep", F.lit(i)).alias("order"), "alone", "rep", "size", "at") for i in range(1, HUBS)]]
    names = [f"hub{i}" for i in range(HUBS)]
    hubs = entries.groupBy("token").agg(F.sum("members").alias("held"), *[F.min(o)[c].alias(f"{name}_{c}") for o, name in zip(orders, names, strict=True) for c in ("alone", "rep", "size", "at")]).where("held > 1")
    hubs = hubs.select("token", F.array(*[F.struct(*[F.col(f"{name}_{c}").alias(c) for c in ("alone", "rep", "size", "at")]) for name in names]).alias("hubs"))
    may_link = lambda h: F.least(F.col("size") - F.col("at"), h["size"] - h["at"]) >= _least_common(F.col("size"), h["size"], percent)
    found = entries.join(hubs, "token").select("gid", F.filter("hubs", may_link).alias("hubs")).where(F.size("hubs") > 0)
    first = found.groupBy("gid").agg(F.min(F.array_min("hubs")).alias("one"), F.max(F.array_max("hubs")).alias("other"))
    return first.select("gid", F.explode(F.array_distinct(F.array("one.rep", "other.rep"))).alias("hub"))


def _linked_sets(sets: DataFrame, percent: int, tables: WorkTables) -> DataFrame:
    """``id`` and ``component`` of every head in ``sets`` (head, size, set) that links with another."""
    signed = prefixes(sets, percent, tables).where(F.size("prefix") > 0)
    signed = tables.written(signed.withColumn("gid", F.xxhash64("size", "alone", "prefix")), "set-prefixes")
    members = signed.select("head", "gid")
    groups = signed.groupBy("gid").agg(F.min("head").alias("rep"), F.count("*").alias("members"), *[F.any_value(c).alias(c) for c in ("size", "alone", "prefix")])
    entries = tables.written(groups.select("gid", "rep", "members", "size", "alone", F.posexplode("prefix").alias("at", "token")).withColumn("at", F.col("at") + F.col("alone")), "prefix-shingles")

    stars = members.join(_typical(groups, entries, percent), "gid").where("head <> hub").select(F.least("head", "hub").alias("a"), F.greatest("head", "hub").alias("b")).distinct()
    links = tables.written(_verified(sets, tables.written(stars, "typical-pairs"), percent), "typical-links")
    connected = components(links, tables)

    placed = tables.written(members.join(connected, F.col("head") == F.col("id"), "left").select("head", "gid", F.coalesce("component", "head").alias("component")), "connected-sets")
    # A group whose members are all connected has one component; no pairs are made within it.
    whole = placed.groupBy("gid").agg(F.when(F.min("component") == F.max("component"), F.min("component")).alias("component"))
    held = entries.select("token", "gid", "size", "at").join(whole, "gid")
    # The smaller set of a linked pair has a shared shingle in an even shorter prefix.
    fewer = held.where(F.col("at") <= F.col("size") - _least_common(F.col("size"), F.col("size"), percent))
    fewer = fewer.select("token", F.col("gid").alias("h"), F.col("size").alias("m"), F.col("at").alias("place"), F.col("component").alias("c"))
    ordered = (F.col("size") > F.col("m")) | ((F.col("size") == F.col("m")) & (F.col("gid") >= F.col("h")))
    room = F.least(F.col("size") - F.col("at"), F.col("m") - F.col("place")) >= _least_common(F.col("size"), F.col("m"), percent)
    apart = ordered & room & ~F.coalesce(F.col("component") == F.col("c"), F.lit(False))
    pairs = held.join(fewer, (held["token"] == fewer["token"]) & apart).select(F.col("gid").alias("g"), "h").distinct()
    left = placed.select(F.col("gid").alias("g"), F.col("head").alias("a"), F.col("component").alias("c"))
    right = placed.select(F.col("gid").alias("h"), F.col("head").alias("b"), F.col("component").alias("d"))
    rest = pairs.join(left, "g").join(right, (pairs["h"] == right["h"]) & (F.col("c") != F.col("d")) & ((F.col("g") != right["h"]) | (F.col("a") < F.col("b"))))
    more = _verified(sets, tables.written(rest.select("a", "b"), "other-pairs"), percent)
    return components(links.union(more), tables)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key it is connected with.

    Null and empty texts have 0 shingles and are their own component, as is
    every text without a link.  Equal rows come back as often as they came.
    Rows with a null key take part; their component is null if all its keys are.
    """
    tables = WorkTables(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("__text"))
    signed = tables.written(sign(rows, "__text", n, percent, tables).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    classes = tables.written(signed.where("size > 0").groupBy("size", "print").agg(F.min("row").alias("head"), F.min("id").alias("least")), "shingle-classes")
    heads = classes.select(F.col("head").alias("row"))
    sets = tables.written(signed.where("set is not null").join(heads, "row", "left_semi").select(F.col("row").alias("head"), "size", "set"), "different-sets")
    connected = _linked_sets(sets, percent, tables)

    placed = classes.join(connected, F.col("head") == F.col("id"), "left").select("size", "print", "least", F.coalesce("component", "head").alias("component"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    known = placed.join(least, "component").select("size", "print", "component_id")
    out = signed.select("id", "size", "print").join(known, ["size", "print"], "left")
    return tables.last(out.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def linked_documents(spark, base_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles agree by at least 90 %."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), n=3, percent=90)
