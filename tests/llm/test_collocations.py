"""Phrases of made-up texts, against counting by brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagemetrics.llm import collocations as c


def expected(rows, least, top):
    f, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                f[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in longer):
                continue
            score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def made_up():
    pick, rows = random.Random(5), [("en", None), (None, ""), ("en", "Ends here"), ("de", "\t ,. \n")]
    sets = {"en": ["New", "York", "the", "of", "a b", "É"], "de": ["der", "x", "New"], None: ["p", "q"], "und": ["p", "r"]}
    for lang, words in sets.items():
        for _ in range(60):
            rows.append((lang, " ".join(pick.choice([*words, words[0] + " " + words[1]]) + pick.choice(["", "", "", "", ".", "\r\n", "\t"]) for _ in range(pick.randrange(40)))))
    return rows + rows[10:30]


@pytest.mark.parametrize("numbered", [c.NUMBERED, 4])
def test_phrases_by_brute_force(spark, numbered):
    rows = made_up()
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, f int, phrase string").repartition(3)
    got = [tuple(r) for r in c.collocations(df, least=30, top=15, numbered=numbered).collect()]
    assert sorted(got) == expected(rows, 30, 15) and len(got) > 30


def test_tiles_count_every_pair():
    pick = np.random.default_rng(1)
    first, second = (np.minimum(pick.zipf(1.2, 400_000), 5000).astype(np.int64) - 1 for _ in "ab")
    codes, counts = c.count_pairs(first, second)
    assert dict(zip(codes.tolist(), counts.tolist())) == Counter(((first << 32) + second).tolist())


def test_empty_table(spark):
    df = spark.createDataFrame([("en", "a")], "lang string, text string").where(F.lit(False))
    assert c.collocations(df).count() == 0


def test_rare_words_are_told_from_frequent_ones_without_a_number(spark):
    frequent = spark.sql(f"SELECT crc32('often') % {c.SLOTS} AS slot")
    numbers = c.Numbers({"en": {b"most": 0}}, c.bitmap(frequent))
    first, last = numbers.pairs("en", [b"most", b"often", b"seldom", b"\n"])
    assert first.tolist() == [0, c.UNKNOWN, c.RARE]
    assert last.tolist() == [c.UNKNOWN, c.RARE, c.RARE]


def test_phrases_that_hold_a_rare_one_are_not_counted():
    numbers = c.Numbers({"en": {b"in": 0, b"New": 1, b"York": 2}}, None)
    numbers.add_phrases(np.array([(1 << 32) + 2]), None)  # of the pairs, only "New York" is frequent
    first, last = numbers.pairs("en", [b"New", b"York", b"in", b"New", b"York"])
    counted = (first >= 0) & (last >= 0)
    assert not counted.any()
    numbers.phrases.clear()
    numbers.add_phrases(np.array([1, (1 << 32) + 2]), None)  # and now "in New"
    first, last = numbers.pairs("en", [b"York", b"in", b"New", b"York"])
    assert first[1] >= 0 and last.tolist() == [1, 2]
