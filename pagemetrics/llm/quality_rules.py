"""Quality rules, kept as a ledger of measurements and failure bits.

Every rule is evaluated once. A policy is a named set of rules, so a new version
of a policy, or the effect of leaving one rule out, only compares bits and never
reads the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemetrics.sources.tables import read_table

WINDOW = 8
# Each rule is a condition that a failing text meets. The order fixes the bits.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * n_lines",
    "long_words": "word_chars > 25 * n_words",
}
# Versions of the policy: the rules that reject a text.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "standard": ["few_words", "repeated_words", "symbols", "repeated_lines", "long_words"],
}


def mask_of(rules: list[str]) -> int:
    """The bits of the given rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def following(array: str, steps: int) -> Column:
    """The array without its first ``steps`` items."""
    return F.slice(array, steps + 1, F.greatest(F.size(array) - steps, F.lit(0)))


def rule_ledger(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, the measurements and ``failed``, which
    has a bit for each of ``RULES`` that the text fails.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts
    the words inside 8-word windows that occur more than once in the text. A
    null or empty text has no words and so fails ``few_words``. Each text is
    measured where it is read, in time linear in its length (n log n where it
    repeats itself); there is no shuffle.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    words = df.select(
        F.col(f"`{id_col}`").alias("id"),
        F.array_remove(F.split(text, r"[ \t-\r]+", -1), "").alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
    )
    measured = words.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("run"),
    )
    # The hash of a window comes from the hashes of its halves.
    for reach in (1, 2, 4):
        measured = measured.withColumn("run", F.zip_with("run", following("run", reach), lambda a, b: F.xxhash64(a, b)))
    windows = F.slice("run", 1, F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)).cast("int"))
    measured = measured.withColumn("run", windows)
    # Only texts that repeat a window are sorted; for the others the rest is null.
    places = F.transform("run", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("run")) < F.size("run")
    measured = measured.withColumn("run", F.when(repeats, F.sort_array(places)))
    twice = F.zip_with("run", following("run", 1), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(twice, lambda pair: pair.isNotNull()))))
    measured = measured.withColumn("run", starts)
    covered = F.zip_with("run", following("run", 1), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    n_repeat_words = F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0))
    measured = measured.withColumn("n_repeat_words", n_repeat_words.cast("long")).drop("run")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed).withColumnRenamed("id", id_col)


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def passing(ledger: DataFrame, policy: str) -> DataFrame:
    """The rows of the ledger that pass the policy.

    The row number keeps Spark from moving the condition below the measurements,
    which would then be repeated for every time that they are mentioned.
    """
    numbered = ledger.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where(passes(policy) & (F.col("_row") >= 0)).drop("_row")


def ablation(ledger: DataFrame) -> DataFrame:
    """For each policy and rule of it: the documents that the policy rejects, that
    fail the rule, and that only this rule rejects."""
    cases = [
        F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(mask_of(rules)).alias("mask"), F.lit(mask_of([r])).alias("bit"))
        for p, rules in POLICIES.items()
        for r in rules
    ]
    # Few distinct bit patterns remain, whatever the number of documents.
    patterns = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    return (
        patterns.select("failed", "n", F.inline(F.array(*cases)))
        .where(hit != 0)
        .groupBy("policy", "rule")
        .agg(
            F.sum("n").alias("rejected"),
            F.sum(F.when(hit.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing_rule"),
            F.sum(F.when(hit == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_by_rule_alone"),
        )
    )


def check_documents(spark, tables_dir: str) -> DataFrame:
    """Measure every document and apply the standard policy to it."""
    ledger = rule_ledger(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("standard").alias("kept"), "failed",
    )
