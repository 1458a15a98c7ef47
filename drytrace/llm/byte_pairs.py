"""Byte-level BPE encoding and decoding with a two-tier vocabulary lookup.

Most pieces of a text are in the vocabulary whole: a minimal perfect hash over all vocabulary entries resolves them
with one probe.  The others are merged from single bytes, taking the lowest-ranked adjacent pair from a heap over a
linked list until no pair is left.  A bounded memo keeps the ids of pieces seen before in the same worker.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.llm.workers import tidy

#: How the vocabulary expects texts to be split into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What the memo of one worker may take, and what an entry takes besides its characters.
MEMO_BYTES, ENTRY_BYTES = 64 << 20, 220


class PerfectHash:
    """A minimal perfect hash: n keys get the slots 0 to n - 1, one each.

    Keys fall into buckets by one half of their hash; each bucket, the fullest first, gets the first seed that sends
    all its keys to free slots.  A key outside the set lands on some slot too, so the caller compares the key there.
    """

    def __init__(self, keys: list[bytes], per_bucket: int = 2):
        self.n, self.n_buckets = len(keys), max(1, len(keys) // per_bucket)
        self.seeds = [0] * self.n_buckets
        self.slots: list[int] = [0] * self.n
        buckets: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(h % self.n_buckets, []).append((h, i))
        free = bytearray(b"\1") * self.n
        for bucket, members in sorted(buckets.items(), key=lambda x: (-len(x[1]), x[0])):
            seed = 1
            while True:
                places = {self._slot(h, seed) for h, _ in members}
                if len(places) == len(members) and all(free[p] for p in places):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for h, i in members:
                free[place := self._slot(h, seed)] = 0
                self.slots[place] = i

    def _slot(self, h: int, seed: int) -> int:
        return (((h ^ seed * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF) >> 32) * self.n >> 32

    def find(self, key: bytes) -> int:
        """Index of the only key that ``key`` can be equal to."""
        h = xxhash.xxh3_64_intdigest(key)
        return self.slots[self._slot(h, self.seeds[h % self.n_buckets])]


class BytePairCodec(dict):
    """Maps a piece of text to its ids, written in decimal and joined by blanks; computes and keeps what is missing."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.taken = 0
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        self.words = [base64.b64decode(word) for word, _ in entries]
        self.ids = [int(rank) for _, rank in entries]
        self.ranks = dict(zip(self.words, self.ids))
        self.bytes_of = {str(i): word for word, i in self.ranks.items()}
        self.whole = PerfectHash(self.words)
        self.split = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> str:
        word = piece.encode()
        at = self.whole.find(word)
        ids = str(self.ids[at]) if self.words[at] == word else " ".join(map(str, self.merge(word)))
        self.taken += ENTRY_BYTES + len(piece) + len(ids)
        if self.taken > MEMO_BYTES:
            self.clear()
            self.taken = 0
        self[piece] = ids
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word that isn't in the vocabulary whole."""
        rank_of, n = self.ranks.get, len(word)
        # Part i reaches from byte i to ends[i]; it is gone when that is 0.  A heap entry is one number made of the
        # rank, the start and the end of a pair.
        ends, before, base = list(range(1, n + 1)), list(range(-1, n)), n + 1
        heap = [(rank * base + i) * base + i + 2 for i in range(n - 1) if (rank := rank_of(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            entry, end = divmod(heapq.heappop(heap), base)
            i = entry % base
            middle = ends[i]
            if not 0 < middle < n or ends[middle] != end:
                continue
            ends[i], ends[middle], before[end] = end, 0, i
            if end < n and (rank := rank_of(word[i:ends[end]])) is not None:
                heapq.heappush(heap, (rank * base + i) * base + ends[end])
            if (left := before[i]) >= 0 and (rank := rank_of(word[left:end])) is not None:
                heapq.heappush(heap, (rank * base + left) * base + end)
        return [self.ranks[word[i:end]] for i, end in enumerate(ends) if end]

    def encode(self, text: str) -> str:
        """Ids of a whole text in decimal, joined by blanks."""
        return " ".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: str) -> bytes:
        """The bytes that ids (as ``encode`` writes them) stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids.split()))


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, built once per worker process."""
    return BytePairCodec(path)


def vocabulary_path(folder: str | None, name: str) -> str:
    """A file in the tokenizer folder, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that the results of few texts are held at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_documents(documents: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column and ``ids`` (array of int, empty for null and empty texts)."""

    def encode(batches):
        ids_of = codec(path).encode
        for batch in small_batches(batches):
            ids = [np.fromstring(ids_of(t), np.int32, sep=" ") if (t := text.as_py()) else [] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.list_(pa.int32()))], [id_column, "ids"])

    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(tidy(encode), f"`{id_column}` long, ids array<int>"))


def decode_documents(encoded: DataFrame, path: str, id_column: str = "doc_id") -> DataFrame:
    """The texts that arrays of token ids stand for; null ids give an empty text."""

    def decode(batches):
        bytes_of = codec(path).bytes_of
        for batch in batches:
            texts = [b"".join(bytes_of[str(i)] for i in ids.as_py() or ()).decode("utf-8", "replace") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], [id_column, "text"])

    return (encoded.select(F.col(id_column).cast("long").alias("id"), "ids")
            .mapInArrow(tidy(decode), f"`{id_column}` long, text string"))


def round_trip_digests(documents: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one blank) and ``decoded_sha256`` (of
    the decoded bytes).  Null texts count as empty; one row per input row.  The ids never leave their task.
    """

    def digest(batches):
        pairs = codec(path)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text"):
                ids = pairs.encode(text.as_py() or "")
                counts.append(ids.count(" ") + 1 if ids else 0)
                encoded.append(hashlib.sha256(ids.encode()).hexdigest())
                decoded.append(hashlib.sha256(pairs.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                                              pa.array(decoded, pa.string())], [id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(tidy(digest), f"`{id_column}` long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
