"""Benchmark decontamination with a positional inverted index.

The index lists, for each word that any benchmark item holds, where it stands in every
document.  Words and documents are numbered, as all later steps join on them.  Ten words in a row are a match.  Eight of ten in their places are a near match.
With two of ten words changed, two of the four rarest are still in place.  So a window is
looked up from each pair of these: the rarer word's places give candidate alignments of item
and document, and the other word's list, shifted by its distance, leaves nearly only real ones.
They are then checked word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import table, written

WINDOW = 10
#: Words of a window that must stand in their places for a near match.
NEAR = 8
#: Rows of a joined side up to which it is sent to all tasks; beyond, both sides are shuffled.
BROADCAST_ROWS = 500_000
#: The index entry of this word is a document's number of words; no word is empty.
LENGTH, LENGTH_NUMBER = "", -1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII, with A to Z in lower case."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)  # then lower() changes A to Z alone, and is much faster
    parts = F.split(F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda w: w != LENGTH)


def small(df: DataFrame) -> DataFrame:
    """Marks ``df`` for broadcast if it is small enough."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``doc``, ``word`` and ``at`` for every place of a word of ``vocabulary`` in every row's whole ``text``.

    ``vocabulary`` gives each ``word`` its ``number``, which stands for it here.  ``doc`` numbers the rows, so that rows
    that share an id stay apart; the numbers hold once the index is written.  The entry of a row's length also has its ``doc_id``.
    """
    rows = docs.select("doc_id", words(F.col("text")).alias("words"), F.monotonically_increasing_id().alias("doc"))
    places = rows.select("doc", "doc_id", F.posexplode(F.array_append("words", F.lit(LENGTH))).alias("at", "word"))
    places = places.join(small(vocabulary), "word")
    return places.select("doc", F.col("number").alias("word"), "at", F.when(F.col("number") == LENGTH_NUMBER, F.col("doc_id")).alias("doc_id"))


def find_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``n_words``, ``n_hit``, ``item_ids`` and ``near_item_ids``.

    ``n_hit`` counts words inside any occurrence of a window of an item.  A window is ten words in a row,
    or a shorter item as a whole.  ``item_ids`` (sorted as strings) are the items with such windows,
    ``near_item_ids`` those with eight words of a window in place.
    A shorter item may lack words too, as long as eight are in place.  Items
    without words or id, and missing or empty texts, match nothing.  Other columns are left out.
    """
    spark = docs.sparkSession
    items = items.where("item_id is not null").select("item_id", words(F.col("text")).alias("words")).distinct()
    items = written(spark, items.where(F.size("words") > 0).withColumn("item", F.xxhash64("item_id", "words")), "benchmark-items")
    terms = items.select("item", F.posexplode("words").alias("i", "word"))
    vocabulary = written(spark, terms.select("word").distinct().withColumn("number", F.monotonically_increasing_id()), "benchmark-words")
    terms = written(spark, terms.join(small(vocabulary), "word").select("item", "i", F.col("number").alias("word")), "benchmark-terms")
    length = spark.createDataFrame([(LENGTH, LENGTH_NUMBER)], vocabulary.schema)
    entries = written(spark, build_index(docs, vocabulary.unionByName(length)), "word-index")
    lengths = entries.where(F.col("word") == LENGTH_NUMBER).select("doc", "doc_id", F.col("at").cast("long").alias("n_words"))
    index = entries.where(F.col("word") != LENGTH_NUMBER).drop("doc_id")

    # per window: pairs of its rarest words; as many as may be changed, and two more; words that no document has come first
    counts = written(spark, index.groupBy("word").count(), "word-counts")
    in_order = (
        terms.join(small(counts), "word", "left")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(F.struct("i", "word", F.coalesce("count", F.lit(0)).alias("n")))).alias("terms"))
    )
    window = in_order.select(
        "item", F.size("terms").alias("size"), "terms", F.explode(F.sequence(F.lit(0), F.greatest(F.size("terms") - WINDOW, F.lit(0)))).alias("start")
    ).select("item", F.slice("terms", F.col("start") + 1, WINDOW).alias("terms"))
    ranked = F.sort_array(F.transform("terms", lambda t: F.struct(t["n"].alias("n"), t["i"].alias("i"), t["word"].alias("word"))))
    rare = window.select("item", F.slice(ranked, 1, F.greatest(F.size("terms") - NEAR, F.lit(0)) + 2).alias("rare"))
    behind = lambda first, k: F.transform(F.slice("rare", k + 2, F.size("rare")), lambda second: F.struct(first.alias("first"), second.alias("second")))
    alone = F.array(F.struct(F.col("rare")[0].alias("first"), F.col("rare")[0].alias("second")))
    pairs = F.when(F.size("rare") == 1, alone).otherwise(F.flatten(F.transform("rare", behind)))
    rare = rare.select("item", F.inline(pairs)).where("first.n > 0")
    first, second = F.col("first"), F.col("second")
    rare = written(
        spark,
        rare.select("item", first["word"].alias("word"), first["i"].alias("i"), second["word"].alias("next"), (second["i"] - first["i"]).alias("apart")).distinct(),
        "rarest-words",
    )

    # places of a pair's rarer word, then of the other at its distance
    candidates = index.join(small(rare), "word").select("doc", F.col("next").alias("word"), (F.col("at") + F.col("apart")).alias("at"), "item", (F.col("at") - F.col("i")).alias("shift"))
    nexts = index.join(small(rare.select(F.col("next").alias("word")).distinct()), "word", "left_semi")
    aligned = written(spark, candidates.join(nexts, ["doc", "word", "at"]).select("doc", "item", "shift").distinct(), "alignments")

    # all words of the item at that shift
    found = index.join(small(aligned.select("doc").distinct()), "doc", "left_semi")
    wanted = aligned.join(small(terms), "item").select("doc", "word", (F.col("i") + F.col("shift")).alias("at"), "item", "shift", "i")
    places = wanted.join(found, ["doc", "word", "at"])
    line = Window.partitionBy("doc", "item", "shift").orderBy("i")
    places = places.select("*", (F.col("i") - F.row_number().over(line)).alias("run"), (F.lead("i", NEAR - 1).over(line) - F.col("i") < WINDOW).alias("near"))
    runs = places.groupBy("doc", "item", "run", "shift").agg(F.min("at").alias("from"), F.max("at").alias("to"), F.max("near").alias("near"))
    sizes = items.select("item", "item_id", F.least(F.size("words"), F.lit(WINDOW)).alias("least"))
    runs = runs.join(small(sizes), "item").withColumn("exact", F.col("to") - F.col("from") + 1 >= F.col("least"))
    ids = lambda c: F.array_sort(F.collect_set(F.when(c, F.col("item_id").cast("string"))))
    hits = runs.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.struct("from", "to")))).alias("spans"),
        ids(F.col("exact")).alias("item_ids"),
        ids(F.col("exact") | F.col("near")).alias("near_item_ids"),
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("end"))
    cover = lambda so_far, s: F.struct(
        (so_far["n"] + F.greatest(F.lit(0), s["to"] - F.greatest(s["from"] - 1, so_far["end"]))).alias("n"), F.greatest(so_far["end"], s["to"]).alias("end")
    )
    n_hit = F.aggregate("spans", start, cover, lambda so_far: so_far["n"])
    none = F.array().cast("array<string>")
    return lengths.join(hits.withColumn("n_hit", n_hit), "doc", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("near_item_ids", none).alias("near_item_ids"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words."""
    found = find_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )
