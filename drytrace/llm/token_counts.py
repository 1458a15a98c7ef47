"""Token counts by byte-pair merging alone: the initial symbols of a word minus the merges that apply to it.

The adjacent pair of the lowest rank is popped from a heap over a linked list of symbols until none is left.  No ids
are produced.  Texts are prepared as the vocabulary file says: composed characters (NFC), lower case, words split off
by a pattern, white space dropped, and the last symbol of a word marked as its end.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMO_WORDS = 700_000
CAPITAL_SIGMA, SMALL_SIGMA = "Σ", "σ"


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: its own where it has one."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class PairCounter(dict):
    """Maps a word to its number of tokens; counts and keeps what is missing."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        self.symbols = [vocabulary[c] for c in letters]
        self.last_symbols = [vocabulary[c + end] for c in letters]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.special_start = os.path.commonprefix(special)

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = n = self.count_word(word.encode())
        return n

    def count_word(self, word: bytes) -> int:
        """Number of tokens of one word."""
        merges, n = self.merges, len(word)
        parts = [self.symbols[b] for b in word[:-1]] + [self.last_symbols[word[-1]]]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*found, i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if (found := merges.get(pair))]
        heap = [(rank, i, pair, made) for rank, made, i, pair in heap]
        heapq.heapify(heap)
        left = n
        while heap:
            _, i, pair, made = heapq.heappop(heap)
            j = after[i]
            if j >= n or parts[i] != pair[0] or parts[j] != pair[1]:
                continue
            left -= 1
            parts[i], parts[j] = made, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((made, parts[k])):
                    heapq.heappush(heap, (found[0], i, (made, parts[k]), found[1]))
            if (h := before[i]) >= 0 and (found := merges.get((parts[h], made))):
                heapq.heappush(heap, (found[0], h, (parts[h], made), found[1]))
        return left

    def count(self, text: str) -> int:
        """Number of tokens of a whole text; strings of special tokens count as one token each."""
        if self.special and self.special_start in text and (pieces := self.special.split(text))[1:]:
            return len(pieces) - 1 + sum(self.count_plain(p) for p in pieces)
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        if not text.isascii():
            # A capital sigma becomes the same letter everywhere, also at the end of a word.
            text = unicodedata.normalize("NFC", text).replace(CAPITAL_SIGMA, SMALL_SIGMA)
        return sum(map(self.__getitem__, self.words(text.lower())))


@lru_cache(maxsize=2)
def pair_counter(path: str) -> PairCounter:
    """The counter of a vocabulary file, built once per worker process."""
    return PairCounter(path)


def count_tokens(documents: DataFrame, path: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size of every whole text: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    Null texts count as empty; one row per input row, repeated ids included.
    """

    def count(batches):
        counter = pair_counter(path)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64()),
                                              pa.array([n > limit for n in counts], pa.bool_())],
                                             [id_column, "n_bytes", "n_tokens", "over_limit"])

    sized = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                             F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, f"`{id_column}` long, n_bytes long, n_tokens long, over_limit boolean")
