"""Benchmark decontamination: find benchmark passages inside documents.

An item is cut into windows of consecutive words.  A window occurs in a document only if
all its shingles (short runs of words) do, so its rarest shingle is prefix enough for the
join.  The place of the match fixes where the window must start; the words there are then
compared with the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import bounded_broadcast
from tillroll.session import new_workspace

SHINGLE_WORDS = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    # Pure ASCII texts take the fast lower(); others must keep the case of letters beyond Z.
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    cut = F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(cut, ""), F.array().cast("array<string>"))


def _shingles(list_: str, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order."""
    run = ", ".join(["word"] + [f"{list_}[i + {k}]" for k in range(1, width)])
    return F.expr(f"slice(transform({list_}, (word, i) -> if(i + {width} <= size({list_}), xxhash64({run}), null)), 1, "
                  f"greatest(size({list_}) - {width - 1}, 0))")


def item_windows(items: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Distinct windows of the items: ``window_id``, ``words``, ``width`` of their shingles."""
    cut = items.select(F.col(item).alias("item"), words(F.col(text)).alias("w")).where("size(w) > 0")
    return cut.select("item", F.explode(F.expr(
        f"transform(sequence(1, greatest(size(w) - {window - 1}, 1)), s -> slice(w, s, {window}))")).alias("words")
    ).groupBy("words").agg(F.collect_set("item").alias("items")).select(
        F.xxhash64("words").alias("window_id"), "words", "items",
        F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("width"))


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Mark the words of each document that lie in a passage of an item.

    Returns per row of ``docs``: the key, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (sorted ids, as text, of the items found) and
    ``contaminated``.  An item of fewer than ``window`` words is one window; items and
    documents without words (null or blank) match nothing.  Items with a null id mark words
    but are not listed.  Rows that share a key share the passages of all of them; rows with a
    null key are never marked.  No other column is read.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "passages")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    windows = written(item_windows(items, item, item_text, window), "windows")
    widths = [r[0] for r in windows.select("width").distinct().orderBy("width").collect()]
    cut = docs.select(F.col(key).alias("key"), words(F.col(text)).alias("w"))
    matches = places = None
    for width in widths:
        placed = windows.where(F.col("width") == width).select(
            "window_id", F.posexplode(_shingles("words", width)).alias("offset", "shingle"))
        seen = cut.where("key is not null").select("key", F.posexplode(_shingles("w", width)).alias("at", "shingle"))
        seen = seen.join(bounded_broadcast(placed.select("shingle").distinct()), "shingle").withColumn("width", F.lit(width))
        placed = placed.withColumn("width", F.lit(width))
        matches, places = (seen, placed) if matches is None else (matches.union(seen), places.union(placed))
    plain = cut.select("key", F.size("w").cast("long").alias("n_words"))
    if not widths:
        return plain.select(F.col("key").alias(key), "n_words", F.lit(0).cast("long").alias("n_hit"),
                            F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated"))
    matches = written(matches, "matches")
    counts = matches.groupBy("shingle", "width").agg(F.count(F.lit(1)).alias("held"))
    # The rarest shingle of a window; one that no document has rules the window out.
    rarest = places.join(counts, ["shingle", "width"], "left").withColumn("place", F.row_number().over(
        Window.partitionBy("window_id").orderBy(F.col("held").asc_nulls_first(), "shingle", "offset"))
    ).where("place = 1 and held is not null").select("window_id", "shingle", "width", "offset")
    starts = (matches.join(rarest, ["shingle", "width"]).select("key", "window_id", (F.col("at") - F.col("offset")).alias("start"))
              .where("start >= 0").join(windows.select("window_id", F.size("words").alias("length")), "window_id"))
    tried = written(starts.groupBy("key").agg(F.collect_list(F.struct("start", "length", "window_id")).alias("starts")), "starts")
    # Only keys are broadcast; the lists of starts have no bound.
    again = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        bounded_broadcast(tried.select("key")), "key", "left_semi").join(tried, "key").select(
        "key", "starts", words(F.col("text")).alias("w"))
    # Length bound: the window must end inside the document.  Then compare word by word.
    fits = again.select("key", F.explode(F.expr("""transform(
        filter(starts, s -> s.start + s.length <= size(w)), s -> named_struct(
            'start', s.start, 'length', s.length, 'window_id', s.window_id,
            'words', slice(w, s.start + 1, s.length)))""")).alias("s")).select("key", "s.*")
    found = written(fits.join(windows.select("window_id", F.col("words").alias("wanted")), "window_id")
                    .where("words = wanted").select("key", "start", "length", "window_id").distinct(), "found")
    reached = F.max(F.col("start") + F.col("length")).over(
        Window.partitionBy("key").orderBy("start", "length", "window_id").rowsBetween(Window.unboundedPreceding, -1))
    hit = found.withColumn("from", F.greatest("start", F.coalesce(reached, F.lit(0)))).groupBy("key").agg(
        F.sum(F.greatest(F.col("start") + F.col("length") - F.col("from"), F.lit(0))).cast("long").alias("n_hit"))
    named = (found.select("key", "window_id").distinct().join(windows.select("window_id", F.explode("items").alias("item")), "window_id")
             .groupBy("key").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items")))
    marks = hit.join(named, "key", "left")
    return plain.join(marks, "key", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
