"""Stretches in which the same words come again and again, found with a suffix automaton per text.

A *run* is a stretch of consecutive words with smallest period q (words q apart are equal) that neither neighbour
extends.  Runs of at least ``REPEATS`` periods and ``SHORTEST`` words count.

Each appended word makes the path from its state to the automaton's root end here.  Parts of that path ended at earlier
places before.  If such a part reaches back over the distance to its earlier end, the words between repeat: that
distance is a period, and the stretch is extended to a run.  A link-cut tree finds the parts of a path and joins them.

Most texts hold no run.  In a run every three words in a row come at least ``REPEATS - 1`` times, so only stretches of
such words go through the automaton; no run is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from drytrace.llm.words import IS_SPACE, mixed, slices, span_hasher, spans, window_hashes

REPEATS, SHORTEST = 4, 6
TRIPLE = 3


class PathTree:
    """The automaton's suffix links, cut into paths that each share the place where they last ended.

    A path is a splay tree by length of the states' words; its root knows the place.  ``up`` leads from a root to the
    state above its path.  State 0 is the automaton's root and isn't part of any path.
    """

    def __init__(self, links: list[int], lengths: list[int]):
        self.up, self.lengths = links, lengths
        self.short, self.long = [0] * len(links), [0] * len(links)
        self.end = [-1] * len(links)

    def _to_root(self, x: int) -> None:
        """Make ``x`` the root of its path's splay tree."""
        up, short, long = self.up, self.short, self.long

        def lift(x: int, y: int) -> None:
            z = up[y]
            if short[y] == x:
                moved = short[y] = long[x]
                long[x] = y
            else:
                moved = long[y] = short[x]
                short[x] = y
            if moved:
                up[moved] = y
            if z:
                if short[z] == y:
                    short[z] = x
                elif long[z] == y:
                    long[z] = x
            up[x], up[y] = z, x

        y, top = up[x], x
        while y and (short[y] == x or long[y] == x):
            z = up[y]
            if z and (short[z] == y or long[z] == y):
                lift(*((y, z) if (short[z] == y) == (short[y] == x) else (x, y)))
                top = z
            else:
                top = y
            lift(x, up[x])
            y = up[x]
        self.end[x] = self.end[top]

    def end_at(self, x: int, place: int) -> Iterator[tuple[int, int]]:
        """Let all words of state ``x`` and of the states above it end at ``place``.

        Yields, for each part of that path with one earlier end, its longest words' length and that end.
        """
        below = 0
        while x:
            self._to_root(x)
            if self.end[x] >= 0:
                yield self.lengths[x], self.end[x]
            if self.long[x]:
                self.end[self.long[x]] = self.end[x]
            self.long[x], below = below, x
            x = self.up[x]
        self.end[below] = place


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, lengths of the longest words, and the state of each prefix; the root is state 0."""
    follow, links, lengths, prefixes = [{}], [0], [0], []
    last = 0
    for n, word in enumerate(words, 1):
        new = len(follow)
        follow.append({})
        links.append(0)
        lengths.append(n)
        at = last
        while word not in follow[at]:
            follow[at][word] = new
            if not at:
                break
            at = links[at]
        else:
            old = follow[at][word]
            if lengths[old] == lengths[at] + 1:
                links[new] = old
            else:
                twin = len(follow)
                follow.append(dict(follow[old]))
                links.append(links[old])
                lengths.append(lengths[at] + 1)
                links[old] = links[new] = twin
                while follow[at].get(word) == old:
                    follow[at][word] = twin
                    if not at:
                        break
                    at = links[at]
        last = new
        prefixes.append(new)
    return links, lengths, prefixes


def runs_of_words(words: list) -> list[tuple[int, int, int]]:
    """All runs of a word list as (start, length, period), by start and period."""
    links, lengths, prefixes = suffix_automaton(words)
    paths, found, reached = PathTree(links, lengths), [], {}
    for place, state in enumerate(prefixes):
        for length, earlier in paths.end_at(state, place):
            period = place - earlier
            if length >= (REPEATS - 1) * period and reached.get(period, -1) < place:
                start, end = place - length - period + 1, place + 1
                while end < len(words) and words[end] == words[end - period]:
                    end += 1
                reached[period] = end - 1
                if end - start >= SHORTEST:
                    found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _frequent_stretches(piece) -> Iterator[tuple[int, int, int]]:
    """Row, first and last + 1 word of the stretches whose word triples are all frequent in their text."""
    starts, ends = spans(~IS_SPACE[piece.data], piece.bounds)
    first = np.searchsorted(starts, piece.bounds)
    triples = window_hashes(span_hasher(piece.data)(starts, ends), TRIPLE)
    if not len(triples):
        return
    row = np.repeat(np.arange(piece.rows), np.diff(first))
    whole = row[:len(triples)] == row[TRIPLE - 1:]
    _, kind, count = np.unique(triples ^ mixed(row[:len(triples)].astype(np.uint64)), return_inverse=True, return_counts=True)
    frequent = whole & (count[kind] >= REPEATS - 1)
    for begin, end in zip(*(x.tolist() for x in spans(frequent, np.array([0, len(frequent)])))):
        if end - begin >= SHORTEST - TRIPLE + 1:
            own = int(row[begin])
            yield own, begin - int(first[own]), end + TRIPLE - 1 - int(first[own])


def _text_runs(texts: pa.Array) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text and its words without repeats, joined by one space."""
    for piece in slices(texts):
        found: dict[int, list] = {}
        for row, begin, end in _frequent_stretches(piece):
            found.setdefault(row, []).append((begin, end))
        for row in range(piece.rows):
            words = piece.data[piece.bounds[row]:piece.bounds[row + 1]].tobytes().split()
            runs = [(begin + start, length, period) for begin, end in found.get(row, ()) for start, length, period in runs_of_words(words[begin:end])]
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(kept).tolist()]
            yield runs, b" ".join(words)


def collapse_runs(documents: DataFrame, text_column: str = "text", runs: str = "runs") -> DataFrame:
    """Add an array column ``runs`` of (start, length, period) and drop what repeats from the texts.

    Words are numbered from 0.  A word goes if it lies in any run after that run's first period; the others are joined by
    one space.  Null, empty and blank texts have no runs and become empty texts.  All other columns and all rows stay as
    they are; an input column named like ``runs`` is replaced.
    """
    kept = [c for c in documents.columns if c not in (text_column, runs)]
    schema = documents.select(*kept, text_column).schema.add(runs, DataType.fromDDL("array<struct<start:long,length:long,period:long>>"))
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches):
        for batch in batches:
            result = list(_text_runs(batch.column(text_column)))
            found = [[dict(zip(("start", "length", "period"), run)) for run in own] for own, _ in result]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array([t for _, t in result], pa.binary()).view(pa.string()),
                                              pa.array(found, kind)], [*kept, text_column, runs])

    return documents.select(*kept, text_column).mapInArrow(collapse, schema)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; of equal ones the first.  Null without runs."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_digests(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document: number of runs, the strongest run, and digests of all runs and of the text without repeats."""
    found = collapse_runs(documents.select(id_column, "text")).withColumn("best", strongest_run(F.col("runs")))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
