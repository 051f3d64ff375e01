"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens, and the bytes of each distinct pre-token are
merged by rank. Short pre-tokens hold their parts and the ranks of adjacent
parts in contiguous rows: the lowest rank of a row is found by a scan, its
boundary is deleted, and only the two neighbouring ranks are looked up again.
Words with equally many parts share one matrix, so a step merges one pair in
each of thousands of words.
"""

from __future__ import annotations

import heapq
import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemetrics.llm.batches import map_rows, share, texts_of
from pagemetrics.sources.tables import read_table

PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The characters that Unicode counts as white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pre-tokens never reach across these coarser pieces, which are faster to find
# and repeat often.
PIECE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NO_MERGE = np.int32(2**31 - 1)
SHORT_BYTES = 256
CACHED_PIECES = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    itself where it is visible Latin-1, else the next one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class BytePairTokenizer:
    """Encodes and decodes with the vocabulary and merges of a byte-level BPE
    ``tokenizer.json``. Added tokens found in a text are encoded as themselves."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocabulary = model["vocab"]
        as_byte = {c: b for b, c in enumerate(byte_characters())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        bytes_of = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in vocabulary.items():
            bytes_of[i] = bytes(as_byte[c] for c in token)
        for token, i in self.special.items():
            bytes_of[i] = token.encode()
        self.sizes = np.fromiter(map(len, bytes_of), np.int64, len(bytes_of))
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(bytes_of), np.uint8)
        self.byte_ids = np.array([vocabulary[c] for c in byte_characters()], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        # The ids of pieces met lately; what was not met again is dropped in time.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, ``NO_MERGE`` where there is none."""
        pair = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_MERGE)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        out = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        flat = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        rows, ids, ranks = np.empty(0, np.int64), np.empty((0, 0), np.int32), np.empty((0, 0), np.int32)
        by_length = np.argsort(lengths, kind="stable")
        bounds = np.searchsorted(lengths[by_length], np.arange(lengths.max(initial=0) + 2))
        for parts in range(int(lengths.max(initial=0)), 0, -1):
            fresh = by_length[bounds[parts] : bounds[parts + 1]]
            if len(fresh):
                new = flat[starts[fresh][:, None] + np.arange(parts)]
                new_ranks = self.rank(new[:, :-1], new[:, 1:])
                joined = len(rows) > 0
                rows = np.concatenate([rows, fresh])
                ids = np.concatenate([ids, new]) if joined else new
                ranks = np.concatenate([ranks, new_ranks]) if joined else new_ranks
            if not len(rows):
                continue
            if parts > 1:
                best = ranks.argmin(axis=1)
                lowest = ranks[np.arange(len(rows)), best]
                live = lowest < NO_MERGE
            else:
                live = np.zeros(len(rows), bool)
            done, width = ids[~live].astype("<i4").tobytes(), 4 * parts
            for k, row in enumerate(rows[~live].tolist()):
                out[row] = done[k * width : (k + 1) * width]
            rows = rows[live]
            if not len(rows):
                continue
            each, best = np.arange(len(rows)), best[live]
            ids, ranks = ids[live], ranks[live]
            ids[each, best] = self.merged[lowest[live]]
            keep = np.ones(ids.shape, bool)
            keep[each, best + 1] = False
            ids = ids[keep].reshape(len(rows), parts - 1)
            keep = np.ones(ranks.shape, bool)
            keep[each, best] = False
            ranks = ranks[keep].reshape(len(rows), parts - 2)
            left, right = np.flatnonzero(best > 0), np.flatnonzero(best < parts - 2)
            ranks[left, best[left] - 1] = self.rank(ids[left, best[left] - 1], ids[left, best[left]])
            ranks[right, best[right]] = self.rank(ids[right, best[right]], ids[right, best[right] + 1])
        return out

    def merge_long(self, word: bytes) -> bytes:
        """The same for one word of any length, with a heap of candidate merges."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self.rank(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r < NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids):
                    r = int(self.rank(np.array([ids[a]]), np.array([ids[b]]))[0])
                    if r < NO_MERGE:
                        heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], "<i4").tobytes()

    def merge(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each distinct pre-token."""
        encoded = [w.encode() for w in words]
        short = [i for i, w in enumerate(encoded) if len(w) <= SHORT_BYTES]
        out = dict(zip([words[i] for i in short], self.merge_short([encoded[i] for i in short])))
        out.update((words[i], self.merge_long(w)) for i, w in enumerate(encoded) if len(w) > SHORT_BYTES)
        return out

    def pieces(self, text: str) -> list[str]:
        """The text in pieces that are encoded independently of each other."""
        if not any(s in text for s in self.special):
            return PIECE.findall(text)
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        out = []
        for part in regex.split(f"({marks})", text):
            out += [part] if part in self.special else PIECE.findall(part)
        return out

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece, as little-endian 32-bit integers."""
        special = {p: np.array([self.special[p]], "<i4").tobytes() for p in pieces if p in self.special}
        whole = {p for p in pieces if p.removeprefix(" ").isalpha()}  # one pre-token each
        cut = {p: PRETOKEN.findall(p) for p in pieces - whole if p not in special}
        words = self.merge(list(whole.union(*cut.values())))
        joined = {p: b"".join([words[w] for w in found]) for p, found in cut.items()}
        return special | {p: words[p] for p in whole} | joined

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        cut = [self.pieces(t) for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        missing = set().union(*cut) - self.known.keys()
        self.known.update({p: self.older[p] for p in missing & self.older.keys()})
        missing -= self.older.keys()
        self.known.update(self.encode_pieces(missing))
        return [b"".join(map(self.known.__getitem__, found)) for found in cut]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts whose ids end at ``ends`` in ``ids``. Unknown ids are skipped,
        and bytes that are not UTF-8 become replacement characters."""
        known = (ids >= 0) & (ids < len(self.sizes))
        ids = np.where(known, ids, 0)
        sizes = np.where(known, self.sizes[ids], 0)
        reached = np.cumsum(sizes)
        total = int(reached[-1]) if len(reached) else 0
        data = self.bytes[np.repeat(self.offsets[ids] - reached + sizes, sizes) + np.arange(total)].tobytes()
        cuts = np.concatenate([[0], reached])[ends].tolist()
        return [data[a:b].decode(errors="replace") for a, b in zip([0, *cuts], cuts)]


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(path: str) -> BytePairTokenizer:
    with open(path, encoding="utf-8") as file:
        return BytePairTokenizer(json.load(file))


def encode(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col``, ``ids array<int>``.

    A null or empty text has no ids. Rows are encoded one by one, so repeated
    rows and null or repeated ids give one result row each. There is no shuffle;
    the vocabulary, of fixed size, is sent to every worker once.
    """
    model = share(df.sparkSession, load_tokenizer(tokenizer_path))

    def work():
        tokenizer = model()

        def handle(batch: pa.RecordBatch) -> list[pa.Array]:
            found = tokenizer.encode(texts_of(batch.column(1)))
            ends = np.cumsum([0, *[len(b) // 4 for b in found]]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))]

        return handle

    return map_rows(df, [id_col, text_col], "ids array<int>", work)


def decode(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of token ids: ``id_col``, ``ids``, ``text``. Null ids give an empty
    text; ids outside the vocabulary are skipped."""
    model = share(df.sparkSession, load_tokenizer(tokenizer_path))

    def work():
        tokenizer = model()

        def handle(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(1)
            ids = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            return [column, pa.array(tokenizer.decode(ids, ends), pa.string())]

        return handle

    return map_rows(df, [id_col, ids_col], "ids array<int>, text string", work)


def encode_documents(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count, and digests of
    the ids (decimal, joined by commas) and of the decoded text."""
    path = tokenizer_file(tokenizer_dir)
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    back = decode(encode(documents, path), path)
    return back.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )
