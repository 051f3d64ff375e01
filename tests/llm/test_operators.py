"""The language-model operators on small made-up rows, against brute force, the
tokenizers library, or an exact round trip."""

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pagemetrics.llm import archive, chat, fingerprints, logistic, mixing, near_duplicates, quality_model, quality_rules, token_counts, tokenizer, toxicity

BASE = [f"word{i * 7 % 101}" for i in range(120)]
TEXTS = [
    None,
    "",
    "one",
    "two words",
    " ".join(BASE),
    " ".join(BASE),
    " ".join(BASE[:60] + ["new"] + BASE[61:]).upper(),
    " ".join(BASE[:40] + ["x"] * 40),
    "I'm <|endoftext|> done\r\n\n  日本語のテキスト 🙂 ½ ２",
    "ab" * 3000,
    "same line\n" * 30,
    "a b c d e f g h " * 6 + "tail | # $",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_tokens_equal_the_library(docs):
    path = tokenizer.tokenizer_file()
    library = Tokenizer.from_file(path)
    got = by_id(tokenizer.decode(tokenizer.encode(docs, path), path))
    counts = by_id(token_counts.count_tokens(docs, path))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids and got[i]["text"] == library.decode(ids, skip_special_tokens=False) == (text or "")
        assert (counts[i]["n_tokens"], counts[i]["n_bytes"]) == (len(ids), len((text or "").encode()))


@pytest.mark.parametrize("held", [0, 12])
def test_token_counts_with_rare_pieces(docs, held):
    path = tokenizer.tokenizer_file()
    library = Tokenizer.from_file(path)
    twice = docs.unionAll(docs.where("doc_id = 4")).unionAll(docs.where("doc_id = 8").withColumn("doc_id", F.lit(None).cast("long")))
    got = {i: r["n_tokens"] for i, r in by_id(token_counts.count_tokens(twice, path, held=held)).items()}
    expected = {i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(TEXTS)}
    assert got == expected | {4: 2 * expected[4], None: expected[8]}
    assert token_counts.count_tokens(docs.where("doc_id < 0"), path).count() == 0


def test_token_counts_save_only_repeated_pieces(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "job_dir", lambda *_: scratch)
    texts = spark.createDataFrame([(i, f"word{i} same{i} same{i}") for i in range(20)], "doc_id long, text string")
    assert token_counts.count_tokens(texts, tokenizer.tokenizer_file(), held=3).count() == 20
    assert spark.read.option("recursiveFileLookup", True).parquet(scratch).count() == 20


def test_rules_by_brute_force(docs):
    got = by_id(quality_rules.rule_ledger(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == expected
    assert quality_rules.ablation(quality_rules.rule_ledger(docs)).count()
    clean = F.lit(" ".join(f"clean{i}" for i in range(50)))
    ledger = quality_rules.rule_ledger(docs.withColumn("text", F.when(F.col("doc_id") == 0, clean).otherwise(F.col("text"))))
    assert set(by_id(quality_rules.passing(ledger, "standard"))) == {0} | {i for i, r in got.items() if r["failed"] == 0}


def test_near_duplicates_by_brute_force(docs):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()

    sets, root = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for a, b in combinations(range(len(TEXTS)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    got = by_id(near_duplicates.near_duplicates(docs, words_each=3, similarity=Fraction(85, 100)))
    assert [got[i]["component_id"] for i in range(len(TEXTS))] == root
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_parity_never_exceeds_the_difference():
    sets = near_duplicates.shingle_sets([" ".join(BASE[:n] + ["x"] * 3 + BASE[n + 3 :]) for n in range(0, 110, 7)], 3)
    for a, b in combinations(sets, 2):
        differ = near_duplicates.parity_of(a) ^ near_duplicates.parity_of(b)
        assert 0 < sum(int(word).bit_count() for word in differ.view("<u8")) <= len(np.setxor1d(a, b))


def test_shingles_stay_within_their_text():
    texts = ["a b c d", None, "a b", "", " c\n", "A b c", "a b c a b c"]
    alone = [near_duplicates.shingle_sets([text], 3)[0].tolist() for text in texts]
    together = [found.tolist() for found in near_duplicates.shingle_sets(texts, 3)]
    assert together == alone and list(map(len, alone)) == [2, 0, 1, 0, 1, 1, 3]


def test_code_that_compares_signatures_can_be_compiled(spark, monkeypatch):
    """The JVM only interprets methods of more than 8,000 bytes."""
    sizes, compare = [], near_duplicates.open_pairs
    execution = spark._jvm.org.apache.spark.sql.execution

    def watched(signatures, similarity):
        pairs = compare(signatures, similarity)
        plan = execution.QueryExecution.prepareExecutedPlan(spark._jsparkSession, pairs._jdf.queryExecution().sparkPlan())
        code = getattr(getattr(execution.debug, "package$"), "MODULE$").codegenString(plan)
        sizes.extend(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        return pairs

    monkeypatch.setattr(near_duplicates, "open_pairs", watched)
    near_duplicates.near_duplicates(spark.createDataFrame([(1, "a b c d")], "doc_id long, text string"))
    assert 1000 < max(sizes) < 8000


def test_signatures_of_long_texts_differ():
    texts = [" ".join(f"{name}{i}" for i in range(60_000)) for name in "abcd"]
    signatures = [near_duplicates.signature_of(s) for s in near_duplicates.shingle_sets(texts, 3)]
    for a, b in combinations(signatures, 2):
        assert (a == b).sum() <= 1


def test_fingerprints(docs):
    rows = docs.withColumn("same", F.col("text")).withColumn("longer", F.concat(F.lit("intro "), "text"))
    for r in fingerprints.compare_fingerprints(rows, "doc_id", "text", ["same", "longer"]).collect():
        assert r["contained_1"] == 1.0 and r["fingerprint"] == r["fingerprint_1"]
    assert fingerprints.containment(*[fingerprints.chunk_weights(t) for t in (TEXTS[4], "intro " + TEXTS[4])]) > 0.8


def test_chat_round_trip(spark):
    # Made-up turns with template marks, escapes, nulls and a repeated row.
    turns = [(1, 0, "user", "</s>[INST] \\<|im_end|> \\\\"), (1, 1, "assistant", "<s>a\\"), (1, 2, None, None), (1, 3, "assistant", "b"), (1, 3, "assistant", "b"), (None, 0, "user", "x")]
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = chat.read_back(formatted).where("conv_id = 1").orderBy("position").collect()
    assert [(r["role"], r["text"]) for r in back] == [(r or "", t or "") for _, _, r, t in turns[:5]]
    examples = chat.expand_examples(formatted)
    whole = chat.example_texts(examples, formatted).orderBy("position").collect()
    assert len(whole) == 3 and whole[1]["context"].startswith(whole[0]["context"] + whole[0]["reply"])
    digest = {r["conv_id"]: r for r in chat.conversation_digests(formatted, examples).collect()}[1]
    assert digest["loss_sha256"] == hashlib.sha256(b"<s>a\\bb").hexdigest()


def test_examples_hold_every_earlier_turn(spark):
    # Made-up turns of one conversation.
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d")]
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    examples = chat.expand_examples(formatted)
    first = "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\n"
    second = first + "b<|im_end|>\n<|im_start|>user\nc<|im_end|>\n<|im_start|>assistant\n"
    got = [(r["context"], r["context_chars"], r["reply"]) for r in examples.orderBy("position").collect()]
    assert got == [(first, len(first), "b<|im_end|>\n"), (second, len(second), "d<|im_end|>\n")]
    digests = "".join(hashlib.sha256(c.encode()).hexdigest() for c in (first, second))
    assert chat.conversation_digests(formatted, examples).first()["contexts_sha256"] == hashlib.sha256(digests.encode()).hexdigest()


def test_archive_round_trip(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "p\r\n\r\nq"), (2, "u", "p\r\n\r\nq"), (3, None, None)], "page_id long, url string, html string")
    archive.write_archive(pages, f"{scratch}/a", "page_id", "url", "html", date="2025-01-01T00:00:00Z")
    records = archive.read_archive(spark, f"{scratch}/a")
    got = {r["id"]: (r["payload"], "revisit" in r["header"]) for r in records.collect()}
    assert got == {1: ("p\r\n\r\nq", True), 2: ("p\r\n\r\nq", False), 3: ("", False)}


def test_mixing(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "small").otherwise("big").alias("source"), F.lit("text").alias("text"))
    weights = spark.createDataFrame([("small", 0.8), ("big", 0.2)], "source string, weight double")
    sizes = {r["source"]: r["count"] for r in mixing.mix_sources(rows, weights).groupBy("source").count().collect()}
    assert abs(sizes["small"] - 4800) < 300 and abs(sizes["big"] - 1200) < 150
    assert mixing.mix_sources(rows.limit(0)).count() == 0
    # Without ids, texts are still drawn one by one; names of other columns don't matter.
    unnamed = rows.select(F.lit(None).cast("long").alias("doc_id"), "source", F.col("doc_id").cast("string").alias("text"), F.lit(1).alias("_copies"), F.lit(1).alias("number"))
    mixed = mixing.mix_sources(unnamed, weights)
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["small"] - 4800) < 300 and abs(sizes["big"] - 1200) < 150 and mixed.columns == [*unnamed.columns, "copy_no"]


def test_toxicity_of_text_without_spaces(spark):
    # Made-up insults inside made-up sentences; only they tell the two labels apart.
    start, ends = "今日はとても", ["良い天気です", "静かな町です", "長い道でした"]
    rows = [(i, f"{start}{'馬鹿野郎' if i % 2 else ''}{ends[i % 3]}{i}", i % 2) for i in range(300)]
    rows += [(300 + i, f"ein ganz {'Schweinehundverein' if i % 2 else 'Schweinebratenessen'} {i}", i % 2) for i in range(300)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = [f"{start}馬鹿野郎です", f"{start}良い天気です", "Der Schweinehundverein", "Die Schweinebratenessen", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [by_id(toxicity.score_toxicity(df, model))[i]["score"] for i in range(len(texts))]
    assert min(got[0], got[2]) > 0.5 > max(got[1], got[3], got[4], got[5])
    assert toxicity.score_toxicity(df.limit(0), model).count() == 0


def test_stems_use_every_script():
    assert toxicity.stems_of("Idiots ภาษาไทยดี x馬鹿だ") == ["idiot", *[w for w in map("".join, zip("ภาษาไทยดี", "าษาไทยดี"))], "x", "馬鹿", "鹿だ"]


def test_segments_are_maximal():
    assert toxicity.best_segments(np.array([1, -2, 3, -1, 2, -9, 4])) == [(0, 1, 1.0), (2, 5, 4.0), (6, 7, 4.0)]


def test_classifiers_on_held_out_labels(spark, sf001):
    scored = toxicity.document_toxicity(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    found = scored.groupBy("toxic").agg(F.avg("predicted").alias("share"))
    shares = {r["toxic"]: r["share"] for r in found.collect()}
    assert shares[1] > 0.6 and shares[0] < 0.05
    good = quality_model.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert good.agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_all_unlabelled_documents_teach(spark):
    # Made-up texts: good ones have more letters and fewer marks, and mostly come from one source.
    noise = F.pmod(F.xxhash64("doc_id"), F.lit(100))
    good = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    docs = spark.range(30_000).withColumnRenamed("id", "doc_id").select(
        "doc_id",
        F.concat(F.repeat(F.lit("plain words "), (noise % 7 + 1).cast("int")), F.repeat(F.lit("# "), F.when(good, noise % 3).otherwise(noise % 5 + 1).cast("int"))).alias("text"),
        F.when(good == (noise > 8), "site").otherwise("feed").alias("source"),
        F.lit("en").alias("lang"),
    )
    labels = docs.where("doc_id % 50 = 0").select("doc_id", good.cast("int").alias("quality"))
    model = quality_model.fit_quality(docs, labels)

    rows = docs.join(labels, "doc_id", "left").orderBy("doc_id").collect()
    views = [np.array([quality_model.text_view(r["text"]) for r in rows]), np.array([quality_model.page_view(r["text"], r["source"], r["lang"]) for r in rows])]
    views = [np.clip((v - v.mean(axis=0)) / (v.std(axis=0) + 1e-3), -8, 8) for v in views]
    given = np.array([np.nan if r["quality"] is None else r["quality"] for r in rows], float)
    aside = np.array([quality_model.xxhash.xxh32_intdigest(str(r["doc_id"])) % 4 == 0 for r in rows])
    taught = [np.where(aside, np.nan, given)] * 2
    for _ in range(quality_model.ROUNDS):
        weights = [logistic.fit(v[~np.isnan(t)], t[~np.isnan(t)]) for v, t in zip(views, taught)]
        chances = [logistic.probability(v, w) for v, w in zip(views, weights)]
        sure = [np.where(p >= quality_model.SURE, 1.0, np.where(p <= 1 - quality_model.SURE, 0.0, np.nan)) for p in chances]
        taught = [np.where(np.isnan(given), s, np.where(aside, np.nan, given)) for s in reversed(sure)]
    assert sum(~np.isnan(taught[0])) > 1000
    for got, expected in zip(model.weights, weights):
        assert np.abs(got - expected).max() < 1e-3


def test_unlike_texts_with_one_id_both_stay(spark):
    text = " ".join(BASE)
    rows = [(1, text, "a"), (2, text + " more", "b"), (2, "something else entirely", "b"), (2, "something else entirely", "b"), (3, "alone", "c"), (None, text, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)
