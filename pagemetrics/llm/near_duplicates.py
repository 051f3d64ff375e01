"""Near-duplicate documents by word shingles: a multi-index Hamming join of
b-bit MinHash signatures, confirmed on the whole shingle sets.

A signature has 32 slots of 16 bits, the lowest bits of 32 minimum hashes. Two
sets of similarity s differ in each slot with probability 1 - s. The slots are
split into 8 chunks of 4: two signatures that differ in at most 15 slots have,
by the pigeonhole principle, a chunk with at most one difference. One allowed
error is enumerated by leaving out each slot of a chunk in turn, so all such
pairs share at least one of 32 keys. At similarity 0.85, more than 15 slots
differ with probability 4e-6; at 0.8, with 2e-4.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemetrics.llm.batches import map_rows
from pagemetrics.llm.components import connected_components
from pagemetrics.session import sized_broadcast
from pagemetrics.sources.tables import read_table

CHUNKS, CHUNK_SLOTS = 8, 4
SLOTS = CHUNKS * CHUNK_SLOTS
PARITY_WORDS = 8
SIGNATURE = [*[f"chunk_{i}" for i in range(CHUNKS)], *[f"parity_{i}" for i in range(PARITY_WORDS)]]
MOST_BITS = 8 * (2 * CHUNKS + 1)
ODD = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(SLOTS)], np.uint64)
# Ids of candidates up to this number are broadcast (8 MB); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# Members of a bucket that one task compares with all others of the bucket.
COMPARED_AT_ONCE = 2_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; distinct numbers stay distinct."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def word_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, given the hashes of the words."""
    joined = np.full(max(len(hashes) - length + 1, 0), length, np.uint64)
    for i in range(length):
        joined = mix(joined + hashes[i : i + len(joined)])
    return joined


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for 64-bit numbers far faster than ``np.unique``."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def shingle_sets(texts: list[str | None], words_each: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles. A-Z count as
    lower case, words are runs of anything but ASCII white space, and a text
    with fewer words than a shingle is one shingle."""
    cut = [(t or "").encode().lower().split() for t in texts]
    lengths = list(map(len, cut))
    flat = np.empty(sum(lengths), object)
    flat[:] = [w for words in cut for w in words]
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    del cut, flat  # words take more memory than all that follows
    runs = word_runs(hashes, words_each)  # of all texts at once; those across two texts are left out below
    sets, at = [], 0
    for length in lengths:
        if 0 < length < words_each:
            own = word_runs(hashes[at : at + length], length)
        else:
            own = runs[at : at + max(length - words_each + 1, 0)]
        sets.append(distinct(own))
        at += length
    return sets


def signature_of(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest hash in each of 32 random orders."""
    least = np.full(SLOTS, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 4096):  # long texts in parts, to bound memory
        orders = shingles[at : at + 4096] * FACTORS[:, None]
        orders ^= orders >> np.uint64(31)
        orders *= ODD
        least = np.minimum(least, orders.min(axis=1))
    return (least & np.uint64(0xFFFF)).astype("<u2")


def parity_of(shingles: np.ndarray) -> np.ndarray:
    """A map of 512 bits, each flipped by every shingle that falls on it. Shingles
    that two sets share cancel out, so their maps differ in at most as many bits
    as there are shingles in only one of them."""
    flips = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view("<i8")


def document_signatures(df: DataFrame, id_col: str, text_col: str, words_each: int) -> DataFrame:
    """``id_col``, ``n_shingles``, ``digest`` of the shingle set, ``chunk_0`` to
    ``chunk_7``: the signature with 4 slots in each 64-bit number, and ``parity_0`` to
    ``parity_7``. Plain columns keep the code that Spark generates to compare two
    signatures small enough for the JVM to compile."""

    def work():
        def handle(batch: pa.RecordBatch) -> list[pa.Array]:
            sets = shingle_sets(batch.column(1).to_pylist(), words_each)
            chunks = np.stack([signature_of(s).view("<i8") for s in sets], axis=1)
            parity = np.stack([parity_of(s) for s in sets], axis=1)
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets], pa.binary()),
                *map(pa.array, chunks),
                *map(pa.array, parity),
            ]

        return handle

    outputs = ["n_shingles bigint", "digest binary", *[f"{name} bigint" for name in SIGNATURE]]
    return map_rows(df, [id_col, text_col], ", ".join(outputs), work)


def document_shingles(df: DataFrame, id_col: str, text_col: str, words_each: int) -> DataFrame:
    """``id_col``, ``shingles``: the whole shingle set of every text."""

    def work():
        def handle(batch: pa.RecordBatch) -> list[pa.Array]:
            sets = shingle_sets(batch.column(1).to_pylist(), words_each)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))]

        return handle

    return map_rows(df, [id_col, text_col], "shingles array<bigint>", work)


MASKS = [~(0xFFFF << (16 * slot)) for slot in range(CHUNK_SLOTS - 1)] + [0xFFFF_FFFF_FFFF]


def whole_keys() -> Column:
    """Every chunk as it is: the keys that most similar signatures share."""
    return F.array(*[F.struct(F.lit(c).alias("place"), F.col(f"chunk_{c}").alias("slots")) for c in range(CHUNKS)])


def keys_of() -> Column:
    """Every chunk once without each of its slots: the keys that two signatures
    share if a chunk has one difference at most."""
    return F.array(
        *[
            F.struct(F.lit(c * CHUNK_SLOTS + i).alias("place"), F.col(f"chunk_{c}").bitwiseAND(F.lit(m).cast("long")).alias("slots"))
            for c in range(CHUNKS)
            for i, m in enumerate(MASKS)
        ]
    )


def _differ(name: str) -> Column:
    """The bits in which a column of the classes ``a_*`` and ``b_*`` differs."""
    return F.col(f"a_{name}").bitwiseXOR(F.col(f"b_{name}"))


def first_place() -> Column:
    """The first place of ``keys_of`` at which ``a_*`` and ``b_*`` have the same key."""
    found = F
    for c in range(CHUNKS):
        for i, m in enumerate(MASKS):
            found = found.when(_differ(f"chunk_{c}").bitwiseAND(F.lit(m).cast("long")) == 0, F.lit(c * CHUNK_SLOTS + i))
    return found


def distance(part: str, words: int) -> Column:
    """The number of bits in which two maps or signatures differ. For signatures
    that is about half of the bits of every slot in which they differ."""
    total = F.lit(0)
    for i in range(words):
        total = total + F.bit_count(_differ(f"{part}_{i}"))
    return total


def can_be_alike(similarity: Fraction) -> Column:
    """Whether the classes ``a_*`` and ``b_*`` are under the signature distance, and
    neither their sizes nor their parity rule out that they are similar enough."""
    most, least = similarity.denominator, similarity.numerator
    sizes = F.least("a_n", "b_n") * most >= F.greatest("a_n", "b_n") * least
    apart = distance("parity", PARITY_WORDS) * (most + least) <= (F.col("a_n") + F.col("b_n")) * (most - least)
    return sizes & apart & (distance("chunk", CHUNKS) <= MOST_BITS)


class _Comparer:
    """Finds the candidate pairs that are similar enough on their whole shingle sets."""

    def __init__(self, df: DataFrame, id_col: str, text_col: str, words_each: int, similarity: Fraction):
        self.texts = df.select(F.col(f"`{id_col}`").alias("class"), F.col(f"`{text_col}`").alias("text"))
        self.words_each, self.similarity = words_each, similarity

    def __call__(self, pairs: DataFrame) -> DataFrame:
        """The rows of ``pairs`` (``a``, ``b``) that are linked."""
        pairs = pairs.checkpoint()
        needed = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        texts = self.texts.join(sized_broadcast(needed, BROADCAST_IDS), "class", "left_semi")
        sets = document_shingles(texts, "class", "text", self.words_each)
        joined = pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("left")), "a")
        joined = joined.join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("right")), "b")
        both = F.size(F.array_intersect("left", "right"))
        union = F.size("left") + F.size("right") - both
        return joined.where(both * self.similarity.denominator >= union * self.similarity.numerator).select("a", "b").checkpoint()


def _side(df: DataFrame, side: str, *kept: str) -> DataFrame:
    """All columns but ``kept`` with the name of the side in front."""
    return df.select(*[F.col(c) if c in kept else F.col(c).alias(f"{side}_{c}") for c in df.columns])


def _pair() -> list[Column]:
    return [F.least("a_class", "b_class").alias("a"), F.greatest("a_class", "b_class").alias("b")]


def centre_pairs(signatures: DataFrame, similarity: Fraction) -> DataFrame:
    """Each class with the one that meets most others in each bucket of a whole
    chunk: as many pairs as a group of copies has members, not their square."""
    keyed = signatures.select("class", F.explode(whole_keys()).alias("key")).select("class", "key.*")
    shared = keyed.groupBy("place", "slots").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = keyed.join(shared, ["place", "slots"]).checkpoint()
    met = members.groupBy("class").agg(F.sum("size").alias("met"))
    centres = members.join(met, "class").groupBy("place", "slots").agg(F.max_by("class", F.struct("met", "class")).alias("centre"))
    pairs = members.join(centres, ["place", "slots"]).where("class <> centre")
    pairs = pairs.select(F.least("class", "centre").alias("a_class"), F.greatest("class", "centre").alias("b_class")).distinct()
    pairs = pairs.join(_side(signatures, "a"), "a_class").join(_side(signatures, "b"), "b_class")
    return pairs.where(can_be_alike(similarity)).select(*_pair())


def open_pairs(signatures: DataFrame, similarity: Fraction) -> DataFrame:
    """All pairs of classes with different ``root`` that share a key and can be
    alike, each once. In every bucket, the members outside its largest group are
    compared with all members; large buckets are split over tasks."""
    keyed = signatures.select("class", "root", F.explode(keys_of()).alias("key")).select("class", "root", "key.*")
    unsettled = keyed.groupBy("place", "slots").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    members = keyed.join(unsettled.select("place", "slots"), ["place", "slots"]).checkpoint()
    counts = members.groupBy("place", "slots", "root").agg(F.count(F.lit(1)).alias("size"))
    buckets = counts.groupBy("place", "slots").agg(
        F.max_by("root", F.struct("size", "root")).alias("main"),
        F.ceil((F.sum("size") - F.max("size")) / COMPARED_AT_ONCE).cast("int").alias("parts"),
    )
    members = members.join(buckets, ["place", "slots"]).join(signatures.drop("root"), "class")
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    others = _side(members.where("root <> main").withColumn("part", part).drop("main", "parts"), "a", "place", "slots", "part")
    every = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    every = _side(every, "b", "place", "slots", "part", "main")
    once = (F.col("a_root") != F.col("b_root")) & ((F.col("b_root") == F.col("main")) | (F.col("a_class") < F.col("b_class")))
    once = once & can_be_alike(similarity) & (first_place() == others.place)
    same = [others[c] == every[c] for c in ("place", "slots", "part")]
    return others.join(every, [*same, once]).select(*_pair())


def near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_each: int = 5,
    similarity: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Group the texts that are linked, directly or through others, by a Jaccard
    similarity of at least ``similarity`` between their sets of shingles.

    Returns a row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept`` (whether the row has that id). Texts
    without words are linked with nothing. Repeated rows stay repeated. A null
    id takes the group of an equal text with an id, or else stands alone.

    Equal sets are one class from the start. Large groups of copies are first
    joined through the centres of their buckets. Then all pairs that share a key
    and are still in different groups are compared, so none is lost.
    """
    rows = document_signatures(df, id_col, text_col, words_each).withColumnRenamed(id_col, "id").checkpoint()
    worded = rows.where("n_shingles > 0")
    # Never null; saying so leaves the null checks out of the code that compares signatures.
    firsts = [F.first("n_shingles").alias("n"), *[F.coalesce(F.first(name), F.lit(0)).alias(name) for name in SIGNATURE]]
    classes = worded.groupBy("digest").agg(F.min("id").alias("class"), *firsts).where("class is not null").checkpoint()
    signatures = classes.drop("digest")
    linked = _Comparer(df, id_col, text_col, words_each, similarity)

    groups = connected_components(linked(centre_pairs(signatures, similarity)))
    rooted = signatures.join(groups, F.col("class") == F.col("node"), "left").withColumn("root", F.coalesce("root", "class")).drop("node")
    links = groups.toDF("a", "b").union(linked(open_pairs(rooted.checkpoint(), similarity)))

    groups = connected_components(links)
    roots = classes.join(groups, F.col("class") == F.col("node"), "left").select("digest", F.coalesce("root", "class").alias("root"))
    found = rows.join(roots, "digest", "left")
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Group the documents whose 3-word shingles are at least 85 % alike."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return near_duplicates(documents, words_each=3, similarity=Fraction(85, 100))
