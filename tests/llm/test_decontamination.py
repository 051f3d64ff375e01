"""Benchmark passages in made-up documents, against a search by brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pagemetrics.llm.decontamination import benchmark_hits, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    held, hit, found = words(text), set(), set()
    for item, words_text in items:
        own = words(words_text)
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        places = [i for i in range(len(held) - n + 1) if n and tuple(held[i : i + n]) in windows]
        hit.update(k for i in places for k in range(i, i + n))
        if places and item is not None:
            found.add(str(item))
    return len(held), len(hit), sorted(found)


def made_up(seed):
    """Texts over few words, so that short sequences repeat everywhere."""
    pick = random.Random(seed)
    text = lambda n: " ".join(pick.choice(["Ä", "a", "B", "c3", "ÉÉ", "d"]) for _ in range(n))
    items = [(1, text(14)), (2, text(10)), (3, text(9)), (11, text(6)), (5, text(3) + " only"), (6, "solo!"), (7, ""), (8, None), (None, text(12))]
    items.append((2, items[1][1]))
    docs = [None, "", "a", "SOLO", text(3000)]
    for _, item in items:
        docs += [f"{text(5)}, {item}. {text(7)}", f"x {(item or '')[:-3]} y", (item or "").upper()]
    return docs, items


@pytest.mark.parametrize("seed", [1, 2])
def test_hits_by_brute_force(spark, seed):
    docs, items = made_up(seed)
    ids = [None if i % 5 == 0 else i // 2 for i in range(len(docs))]
    rows = spark.createDataFrame([(i, t, "extra", i) for i, t in zip(ids, docs)], "doc_id int, text string, words string, row int").repartition(3)
    table = spark.createDataFrame(items, "item_id int, text string")
    got = [(r["id"], r["n_words"], r["n_hit"], r["items"]) for r in contamination(benchmark_hits(rows, table)).collect()]
    assert sorted(got, key=str) == sorted(((i, *expected(t, items)) for i, t in zip(ids, docs)), key=str)
    assert sum(r[2] > 0 for r in got) > 10


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id int, text string")
    items = spark.createDataFrame([(1, " . ")], "item_id int, text string")
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in contamination(benchmark_hits(docs, items)).collect()] == [(2, 0, [])]
    assert contamination(benchmark_hits(docs.where(F.lit(False)), items)).count() == 0
    assert contamination(benchmark_hits(docs.where(F.lit(False)), docs.withColumnRenamed("doc_id", "item_id"))).count() == 0
