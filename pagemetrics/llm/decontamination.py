"""Benchmark passages in training documents, found by winnowing.

Every window of ten words is represented by the smallest hash of the short word
sequences in it. Neighbouring windows mostly share theirs, so a text has far fewer
such fingerprints than words, and yet two equal windows always have the same one.
Fingerprints of documents are joined with those of the benchmark. Around each
match, the windows are then compared word by word, so every shared passage of at
least one window is found, and nothing else.

All steps are built-in expressions. Texts are read twice and not shuffled, as long
as the matches are few enough to be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemetrics.session import BROADCAST_MAX_ROWS, sized_broadcast
from pagemetrics.sources.tables import read_table

WINDOW = 10  # words that a shared passage has at least; shorter items count as a whole
GRAM = 4  # words that are hashed together
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-/:-`{-\x7F]+", -1), "")


def _starts(length: int) -> Column:
    """How many sequences of ``length`` words a text has."""
    return F.greatest(F.size("words") - length + 1, F.lit(0))


def with_window_keys(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``keys_<n>`` for each of ``lengths``: for every window of n of ``words``,
    the smallest hash of a sequence of ``GRAM`` words in it (of all n if it has fewer)."""

    def next_ones(array: str, at: Column, count: int) -> list[Column]:
        return [F.get(array, at + i) for i in range(1, count)]

    grams = {n: min(n, GRAM) for n in lengths}
    for size in set(grams.values()):
        hashed = F.transform("words", lambda w, i: F.xxhash64(w, *next_ones("words", i, size)))
        df = df.withColumn(f"_{size}", F.slice(hashed, 1, _starts(size)))
    for n, size in grams.items():
        reach = n - size + 1
        least = F.transform(f"_{size}", lambda h, i: F.least(h, *next_ones(f"_{size}", i, reach))) if reach > 1 else F.col(f"_{size}")
        df = df.withColumn(f"keys_{n}", F.slice(least, 1, _starts(n)))
    return df.drop(*[f"_{size}" for size in set(grams.values())])


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> tuple[DataFrame, list[int]]:
    """``item``, ``length``, ``key`` and ``window`` (its words) of every window of the
    items, and the lengths that occur."""
    words = items.select(F.col(f"`{id_col}`").cast("string").alias("item"), words_of(F.col(f"`{text_col}`")).alias("words"))
    words = words.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    lengths = sorted(r["length"] for r in words.select("length").distinct().collect())
    keyed = with_window_keys(words, lengths)
    keys = F.coalesce(F.lit(None).cast("array<bigint>"), *[F.when(F.col("length") == n, F.col(f"keys_{n}")) for n in lengths])
    placed = keyed.select("item", "length", "words", F.posexplode(keys).alias("first", "key"))
    window_words = F.array_join(F.slice("words", F.col("first") + 1, F.col("length")), " ")
    return placed.select("item", "length", "key", window_words.alias("window")).distinct(), lengths


def with_fingerprints(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``runs_<n>`` for each of ``lengths``: the runs of neighbouring windows that
    share a key, as (length, key, first window, end)."""
    df = with_window_keys(df, lengths)
    for n in lengths:
        keys = F.col(f"keys_{n}")
        # The end of the keys counts as a change too, so that every run has an end.
        changes = F.filter(F.sequence(F.lit(0), F.size(keys)), lambda i: ~F.get(keys, i).eqNullSafe(F.get(keys, i - 1)))
        df = df.withColumn("_changes", changes)
        run = lambda at, i: F.struct(F.lit(n).alias("length"), F.get(keys, at).alias("key"), at.alias("first"), F.get("_changes", i + 1).alias("end"))
        df = df.withColumn(f"runs_{n}", F.transform("_changes", run)).drop("_changes")
    return df.drop(*[f"keys_{n}" for n in lengths])


def matching_runs(whole: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """For each text (``i`` and ``d``, its id and digest) the runs whose key the benchmark has."""
    keys = windows.select(F.col("length").alias("_l"), F.col("key").alias("_k")).distinct()
    runs = F.concat(*[F.col(f"runs_{n}") for n in lengths])
    # The outer form, as Spark moves the filter of the inner one below the keys and so repeats their work.
    marks = with_fingerprints(whole, lengths).select(F.col("id").alias("i"), F.col("digest").alias("d"), F.inline_outer(runs))
    same = (F.col("key") == F.col("_k")) & (F.col("length") == F.col("_l"))
    found = marks.join(sized_broadcast(keys), same, "left_semi").where("end is not null").drop("key").distinct().checkpoint()
    few = found.count() <= BROADCAST_MAX_ROWS
    found = found.groupBy("i", "d").agg(F.collect_list(F.struct("length", "first", "end")).alias("found"))
    return F.broadcast(found) if few else found


def benchmark_hits(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """Every place where a window of a benchmark item occurs in a document.

    Returns ``row`` (a number for each input row, so that rows with equal or null
    ids stay apart), ``id``, ``n_words``, and for each hit ``first`` and ``end`` (words
    of the document, from 0) and ``item`` (its id as text). Rows without a hit
    appear once, with nulls there; null and empty texts have no words. An item
    with fewer words than ``window`` is one window, an empty one is none.
    """
    windows, lengths = benchmark_windows(items, item_id_col, item_text_col, window)
    windows = windows.checkpoint()
    text = F.col(f"`{text_col}`")
    whole = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("digest"), words_of(text).alias("words"))
    row, n_words = F.monotonically_increasing_id().alias("row"), F.size("words").cast("long").alias("n_words")
    if not lengths:
        nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("first", "int"), ("end", "int"), ("item", "string"))]
        return whole.select(row, "id", n_words, *nothing)
    found = matching_runs(whole, windows, lengths)
    whole = whole.join(found, F.col("id").eqNullSafe(F.col("i")) & (F.col("digest") == F.col("d")), "left")

    def checked(run: Column) -> Column:
        def place(first: Column) -> Column:
            words = F.array_join(F.slice("words", first + 1, run["length"]), " ")
            return F.struct(first.alias("first"), (first + run["length"]).alias("end"), words.alias("words"))

        return F.transform(F.sequence(run["first"], run["end"] - 1), place)

    places = whole.select(row, "id", n_words, F.flatten(F.transform("found", checked)).alias("places"))
    places = places.select("row", "id", "n_words", F.explode_outer("places").alias("at"))
    # A row without a match gets words that no window has, so that such rows don't meet in one task.
    words = F.coalesce(F.col("at.words"), F.concat(F.lit(" "), F.col("row").cast("string")))
    windows = sized_broadcast(windows.select("item", "window").withColumn("hit", F.lit(True)))
    hits = places.withColumn("words", words).join(windows, F.col("words") == F.col("window"), "left")
    return hits.select("row", "id", "n_words", *[F.when(F.col("hit"), F.col(f"at.{c}")).alias(c) for c in ("first", "end")], "item")


def contamination(hits: DataFrame) -> DataFrame:
    """One row per document row of ``benchmark_hits``: ``id``, ``n_words``, ``n_hit`` (words
    inside a shared window), ``n_items`` and ``items`` (distinct ids as text, in byte
    order; items without an id count as hits only)."""
    spans = F.sort_array(F.collect_set(F.when(F.col("first").isNotNull(), F.struct("first", "end"))))
    rows = hits.groupBy("row").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"), spans.alias("spans"), F.sort_array(F.collect_set("item")).alias("items")
    )
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reached"))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["first"], state["reached"]), F.lit(0))
        return F.struct((state["covered"] + new).alias("covered"), F.greatest(state["reached"], span["end"]).alias("reached"))

    n_hit = F.aggregate("spans", start, add, lambda state: state["covered"])
    return rows.select("id", "n_words", n_hit.cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items")


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark, and of which items."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = contamination(benchmark_hits(documents, read_table(spark, tables_dir, "benchmark", "item_id", "text")))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", "n_items", digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
