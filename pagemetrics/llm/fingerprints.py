"""Shift-resistant fingerprints of texts.

A rolling gear hash over the UTF-8 bytes cuts a text where the last bytes say
so, not at fixed places: an insertion changes the chunks around it and leaves
the rest alone. Cuts are normalised: a strict condition applies up to the
normal chunk size and a loose one beyond it, which keeps chunk sizes close to
it. The fingerprint is the set of chunk digests, each weighted by the bytes
that it covers.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pagemetrics.llm.batches import map_rows, texts_of

SMALLEST, NORMAL, LARGEST = 16, 32, 128
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xE0000000)


def gear_table() -> np.ndarray:
    """A fixed random 32-bit number for each byte."""
    return np.array([xxhash.xxh32_intdigest(bytes([b]), seed=1) for b in range(256)], np.uint32)


GEAR = gear_table()


def chunk_weights(text: str) -> dict[int, int]:
    """The digests of a text's chunks, and how many bytes each covers in all."""
    data = text.encode()
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    for reach in (1, 2, 4, 8, 16):  # each step doubles the bytes that a hash covers, up to 32
        rolled[reach:] += rolled[:-reach] << np.uint32(reach)
    loose = np.flatnonzero((rolled & LOOSE) == 0)
    strict = loose[(rolled[loose] & STRICT) == 0].tolist()
    loose = loose.tolist()
    weights: dict[int, int] = {}
    start, size = 0, len(data)
    while start < size:
        end = min(start + LARGEST, size)
        i = bisect_left(strict, start + SMALLEST - 1)
        if i < len(strict) and strict[i] < start + NORMAL:
            end = strict[i] + 1
        else:
            i = bisect_left(loose, start + NORMAL)
            if i < len(loose) and loose[i] < end:
                end = loose[i] + 1
        digest = xxhash.xxh64_intdigest(data[start:end])
        weights[digest] = weights.get(digest, 0) + end - start
        start = end
    return weights


def containment(part: dict[int, int], whole: dict[int, int]) -> float:
    """The share of ``part`` (0 to 1, by bytes) that ``whole`` also holds. An
    empty text is contained in an empty text only."""
    if not part:
        return float(not whole)
    shared = part.keys() & whole.keys()
    return sum(min(part[d], whole[d]) for d in shared) / sum(part.values())


def digest_of(weights: dict[int, int]) -> str:
    """A digest that stands for the whole fingerprint; it doesn't depend on order."""
    pairs = np.array(sorted(weights.items()), np.uint64)
    return hashlib.sha256(pairs.tobytes()).hexdigest()


def compare_fingerprints(df: DataFrame, id_col: str, text_col: str, others: list[str]) -> DataFrame:
    """Fingerprint ``text_col`` and each column of ``others``, and measure how
    much of the text each of the others contains.

    Returns ``id_col``, ``fingerprint``, then ``fingerprint_i`` and
    ``contained_i`` for the i-th other text, from 1. Null texts are empty;
    equal texts have equal fingerprints and contain each other fully. Rows
    are independent, so there is no shuffle.
    """
    outputs = ["fingerprint string"]
    for i in range(1, len(others) + 1):
        outputs += [f"fingerprint_{i} string", f"contained_{i} double"]

    def work():
        def handle(batch: pa.RecordBatch) -> list[pa.Array]:
            own = [chunk_weights(t) for t in texts_of(batch.column(1))]
            arrays = [pa.array(map(digest_of, own), pa.string())]
            for k in range(2, batch.num_columns):
                other = [chunk_weights(t) for t in texts_of(batch.column(k))]
                arrays.append(pa.array(map(digest_of, other), pa.string()))
                arrays.append(pa.array(map(containment, own, other), pa.float64()))
            return arrays

        return handle

    return map_rows(df, [id_col, text_col, *others], ", ".join(outputs), work)
