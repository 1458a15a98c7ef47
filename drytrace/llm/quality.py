"""Quality rules for documents: fixed limits first, then boosted trees over statistics of the whole text.

The statistics are counted with a few numpy passes over each Arrow text column.  The trees are trained on a bounded
sample of labelled documents and sent to the executors as flat arrays.  Repetition and symbols may only lower a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.llm.boosting import Forest, train
from drytrace.llm.words import CONTINUATION, IS_SPACE, LEAD_MASK, TextSlice, mixed, slices, span_hasher, spans, window_hashes
from drytrace.llm.workers import tidy

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "word_length", "symbols", "dup_lines", "repeated", "distinct", "upper", "digits", "marks", "line_words")
#: Whether a feature may only raise (1) or lower (-1) the score, or both (0).
DIRECTIONS = [0, 0, -1, -1, -1, 0, 0, 0, 0, 0]

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_IS_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
_IS_MARK = np.isin(np.arange(256), list(b"!?.,;:\"'()-_=+/\\[]{}~^`@")) | _IS_SYMBOL


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of true flags between consecutive bounds."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _rows_of(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _first_of_kind(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs for the first time."""
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _repeated_words(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """True for words inside a ``WINDOW``-word run that its row holds twice or more."""
    n = len(words) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(words), bool)
    keys = window_hashes(words, WINDOW) ^ mixed(rows[:n].astype(np.uint64))
    keys, places = keys[whole := rows[:n] == rows[WINDOW - 1:]], np.flatnonzero(whole)
    order = np.argsort(keys)
    keys = keys[order]
    twice = np.zeros(len(keys), bool)
    twice[1:] = keys[1:] == keys[:-1]
    twice[:-1] |= twice[1:].copy()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, places[order[twice]], 1)
    np.add.at(change, places[order[twice]] + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def text_statistics(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Counts (one column per name in ``COUNTS``) and features (per name in ``FEATURES``) of each row."""
    data, bounds = piece.data, piece.bounds
    inside = ~IS_SPACE[data]
    hashes = span_hasher(data)
    starts, ends = spans(inside, bounds)
    word_bounds = np.searchsorted(starts, bounds)
    words, rows = hashes(starts, ends), _rows_of(word_bounds)

    line_starts, line_ends = spans(data != ord("\n"), bounds)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_bounds = np.searchsorted(line_starts, bounds)
    line_keys = hashes(line_starts, line_ends) ^ mixed(_rows_of(line_bounds).astype(np.uint64))

    n_words, n_lines = np.diff(word_bounds), np.diff(line_bounds)
    chars = _per_row((data & LEAD_MASK) != CONTINUATION, bounds)
    word_chars = _per_row(inside & ((data & LEAD_MASK) != CONTINUATION), bounds)
    symbols = _per_row(_IS_SYMBOL[data], bounds)
    dup_lines = _per_row(~_first_of_kind(line_keys), line_bounds)
    repeated = _per_row(_repeated_words(words, rows), word_bounds)
    distinct = _per_row(_first_of_kind(words ^ mixed(rows.astype(np.uint64))), word_bounds)

    some_words, some_chars = np.maximum(n_words, 1), np.maximum(chars, 1)
    counts = np.stack([n_words, word_chars, symbols, dup_lines, repeated], axis=1)
    features = np.stack([
        np.log1p(n_words), word_chars / some_words, symbols / some_chars, dup_lines / np.maximum(n_lines, 1), repeated / some_words,
        distinct / some_words, _per_row(_IS_UPPER[data], bounds) / some_chars, _per_row(_IS_DIGIT[data], bounds) / some_chars,
        _per_row(_IS_MARK[data], bounds) / some_chars, n_words / np.maximum(n_lines, 1)], axis=1)
    return counts, features


def train_quality_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", max_rows: int = 8000) -> Forest:
    """Train on at most ``max_rows`` labelled documents, drawn by a hash of the id.

    Only their statistics come to the driver: ten numbers per document.  Without labelled documents the model
    accepts everything.
    """
    chosen = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))

    def measure(batches):
        for batch in batches:
            features = [text_statistics(piece)[1] for piece in slices(batch.column("text"))]
            rows = np.concatenate(features) if features else np.empty((0, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], ["label", "features"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = (texts.join(F.broadcast(chosen), "id").select("label", "text")
              .mapInArrow(tidy(measure), "label double, features array<double>").collect())
    if not sample:
        return train(np.empty((0, len(FEATURES))), np.ones(1), DIRECTIONS)
    return train(np.array([r.features for r in sample]), np.array([r.label for r in sample]), DIRECTIONS)


def judge_quality(documents: DataFrame, model: Forest, id_column: str = "doc_id", text_column: str = "text",
                  min_score: float = 0.5, keep_columns: bool = False) -> DataFrame:
    """Judge every document: its counts, ``base_failed``, ``kept`` and ``score`` (the model's probability of quality).

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words and texts with more than ``MAX_REPEAT_PERCENT`` of
    their words in repeated windows; those are never kept.  Null and empty texts have no words.  One row per input
    row, repeated ids included.  With ``keep_columns`` the result is the input's own columns for kept rows only.
    """
    forest = documents.sparkSession.sparkContext.broadcast(model)

    def judged(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        parts = [text_statistics(piece) for piece in slices(batch.column(text_column))]
        counts = np.concatenate([c for c, _ in parts]) if parts else np.empty((0, len(COUNTS)), np.int64)
        features = np.concatenate([f for _, f in parts]) if parts else np.empty((0, len(FEATURES)))
        score = forest.value.probability(features)
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
        return {**{name: pa.array(column) for name, column in zip(COUNTS, counts.T)}, "base_failed": pa.array(failed),
                "kept": pa.array(~failed & (score >= min_score)), "score": pa.array(score)}

    if keep_columns:
        return documents.mapInArrow(tidy(lambda batches: (b.filter(judged(b)["kept"]) for b in batches)), documents.schema)

    def report(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({id_column: batch.column(id_column), **judged(batch)})

    narrow = documents.select(F.col(id_column).cast("long").alias(id_column), text_column)
    return narrow.mapInArrow(tidy(report), f"`{id_column}` long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                     "n_repeat_words long, base_failed boolean, kept boolean, score double")
