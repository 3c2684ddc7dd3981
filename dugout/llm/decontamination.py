"""Finding benchmark items inside documents, so that they can be kept out of training data.

A copy of an item may lie anywhere in a document, so documents are compared window by window, each window as long as the item.
A window as similar as asked shares most of its shingles with the item, so windows are laid where a document shares a shingle
with any item, aligned to it. Every such window gets a SimHash fingerprint of its words. Fingerprints within a radius of an item's agree
with it in at least one of ``radius + 1`` blocks, so an equality join on blocks finds all of them. An exact comparison of the
weighted shingles then decides. All steps are SQL expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.quality_rules import bind
from dugout.sources.sinks import cut_lineage

SHINGLE_WORDS = 5
#: Differing bits of 64 up to which windows are compared exactly. One changed word costs five shingles but only one of the words that
#: make a fingerprint. Windows with a similarity of 0.8 differ in 6 to 9 bits on average, and in more than 16 in fewer than 1 of 200.
RADIUS = 16
#: A table of benchmark shingles or blocks is sent to all tasks up to this many rows of a few numbers each.
BROADCAST_ROWS = 2_000_000


def words_of(text: str) -> Column:
    """The words of a text: runs of letters and digits in lower case."""
    return F.expr(rf"regexp_extract_all(lower(coalesce(cast({text} as string), '')), '[\\p{{L}}\\p{{N}}]+', 0)")


def word_hashes(text: str) -> Column:
    """Hashes of all words, in order."""
    return F.transform(words_of(text), lambda word: F.xxhash64(word))


def shingles(text: str) -> Column:
    """Hashes of all runs of five words, in order.

    A text with fewer words has one shingle of all its words, and one without words has none.
    """

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
        many = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))
        few = F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(w) >= SHINGLE_WORDS, many).otherwise(few)

    return bind(words_of(text), hashes)


def simhash(hashes: str) -> Column:
    """The 64-bit fingerprint of an array of hashes: each bit is that of more than half of them."""
    votes = f"aggregate({hashes}, 0, (n, h) -> n + cast(shiftright(h, b) & 1L as int))"
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(2 * {votes} > size({hashes}), shiftleft(1L, b), 0L))"
    )


def numbered(hashes: Column) -> Column:
    """Hashes that tell repeated elements apart by their count so far, so that sets of them intersect like multisets."""
    return bind(F.array_sort(hashes), lambda s: F.transform(s, lambda h, i: F.xxhash64(h, i - F.array_position(s, h))))


def similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of hashes: each counts as often as it occurs."""
    common = F.size(F.array_intersect(numbered(left), numbered(right)))
    return common / (F.size(left) + F.size(right) - common)


def blocks(fingerprint: str, radius: int) -> Column:
    """The blocks of a fingerprint, each a number made of its place and bits."""
    edges = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
    parts = [f"{n * 2**32}L + (shiftrightunsigned({fingerprint}, {a}) & {2 ** (b - a) - 1}L)" for n, (a, b) in enumerate(zip(edges, edges[1:]))]
    return F.expr(f"array({', '.join(parts)})")


def small_side(table: DataFrame) -> DataFrame:
    """The table, marked for broadcasting when its rows are few enough. Otherwise Spark joins by shuffling."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def find_items(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    radius: int = RADIUS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, the best window's ``similarity`` and its ``first_word``.

    Items without words match nothing. An item of fewer than five words matches only a document of exactly those words.
    Repeated items and documents give one row per pair of ids. Rows with a NULL id are compared and reported under NULL.
    """
    items = cut_lineage(
        benchmark.select("item_id", shingles("text").alias("shingles"), word_hashes("text").alias("words")).where("size(shingles) > 0").distinct()
        .select("item_id", "shingles", F.size("shingles").alias("length"), simhash("words").alias("fp"), F.monotonically_increasing_id().alias("item")),
        "benchmark-items",
    )
    starts = items.select("item_id", "length", F.posexplode("shingles").alias("offset", "h"))
    firsts = starts.groupBy("item_id", "length", "h").agg(F.min("offset").alias("offset"))
    anchors = cut_lineage(firsts.groupBy("h").agg(F.collect_set(F.struct("length", "offset")).alias("places")), "benchmark-anchors")

    hashed = documents.select(F.col(doc_id).alias("doc_id"), shingles(text).alias("all"))
    found = hashed.select("doc_id", F.posexplode("all").alias("at", "h")).join(small_side(anchors), "h")
    windows = found.select("doc_id", F.explode("places").alias("p"), "at").select(
        "doc_id", F.struct((F.col("at") - F.col("p.offset")).alias("start"), F.col("p.length").alias("length")).alias("w")
    )
    spots = cut_lineage(windows.groupBy("doc_id").agg(F.collect_set("w").alias("windows")), "benchmark-windows")

    ids = spots.withColumnRenamed("doc_id", "_id")
    again = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(ids, F.expr("doc_id <=> _id"))

    def part(w: Column) -> Column:
        """What a document has in a window; only this much of it is copied."""
        first = F.greatest(w["start"], F.lit(0))
        size = F.greatest(F.least(w["start"] + w["length"], F.size("all")) - first, F.lit(0))
        words = F.slice("words", first + 1, size + SHINGLE_WORDS - 1)
        return F.struct(w["length"].alias("length"), first.alias("first_word"), F.slice("all", first + 1, size).alias("part"), words.alias("words"))

    cut = again.select("doc_id", "windows", shingles("text").alias("all"), word_hashes("text").alias("words"))
    cut = cut.select("doc_id", F.inline(F.transform("windows", part))).where(F.size("part") >= min_similarity * F.col("length"))
    cut = cut.withColumn("part_fp", simhash("words")).drop("words")

    keyed = items.select("item", "length", "fp", F.explode(blocks("fp", radius)).alias("block"))
    near = cut.withColumn("block", F.explode(blocks("part_fp", radius))).join(small_side(keyed), ["length", "block"])
    shared = F.array_min(F.array_intersect(blocks("fp", radius), blocks("part_fp", radius)))
    near = near.where((F.bit_count(F.col("fp").bitwiseXOR(F.col("part_fp"))) <= radius) & (F.col("block") == shared))
    near = near.select("doc_id", "item", "first_word", "part").join(items.select("item", "item_id", "shingles"), "item")
    scored = near.withColumn("similarity", similarity(F.col("part"), F.col("shingles"))).where(F.col("similarity") >= min_similarity)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back")))
    return scored.groupBy("doc_id", "item_id").agg(best.alias("b")).select(
        "doc_id", "item_id", "b.similarity", (-F.col("b.back")).alias("first_word")
    )


def without_items(documents: DataFrame, found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item was found. Rows that share an id, or have none, go together."""
    listed = found.select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(listed, documents[doc_id].eqNullSafe(F.col("_found")), "left_anti")


def drop_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without those that contain a benchmark item, each row judged by its own text.

    Ids may repeat or be NULL: the documents are written once with a row number, which takes the id's place. Their own columns
    may have any names. An empty table stays empty.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("_row"), F.col(text).alias("_text"), F.struct("*").alias("document"))
    rows = cut_lineage(numbered, "numbered-documents")
    return without_items(rows, find_items(rows, benchmark, doc_id="_row", text="_text"), doc_id="_row").select("document.*")
