"""Removing passages that an earlier document already holds, word by word and exactly.

A window is a number of consecutive words.  Of the short word groups within a window, the one with the smallest hash is its
minimiser.  Neighbouring windows mostly share it, so they travel together, as one packed string, to the minimiser's bucket.
Equal windows have equal minimisers: looking up the windows of a bucket finds the smallest document that holds each.

* Buckets are counted first, by minimisers alone.  Texts of buckets with one document never travel.
* A bucket with more than ``CROWDED`` strings (a phrase that very many documents share, or a large group of copies) would
  be too much for one task.  A string that a smaller document holds too goes as a whole, without a look at its windows.
  The rest are the first of their kind; they hold every window together with the smallest document that has it.
* If those are still more than ``CROWDED``, their windows are dealt out by their own digests and counted by Spark's aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.llm.stored import stored
from drytrace.llm.words import IS_SPACE, TextSlice, slices, span_hasher, spans, window_hashes

WINDOW, GROUP = 50, 5
CROWDED = 1_000
LONGEST = 2_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def minimiser_stretches(piece: TextSlice, window: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with one minimiser: row, first word, number of windows, minimiser.

    Stretches of more than ``LONGEST`` windows, as in endless repeats of one word, are cut.
    """
    starts, ends = spans(~IS_SPACE[piece.data], piece.bounds)
    group = min(GROUP, window)
    if len(starts) < window:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    first = np.searchsorted(starts, piece.bounds)
    row = np.repeat(np.arange(piece.rows), np.diff(first))
    lowest = sliding_minimum(window_hashes(span_hasher(piece.data)(starts, ends), group), window - group + 1)
    row = np.where(row[:len(lowest)] == row[window - 1:], row[:len(lowest)], -1)
    begins = np.concatenate(([True], (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1])))
    run = np.flatnonzero(begins)
    begins[(np.arange(len(lowest)) - run[np.cumsum(begins) - 1]) % LONGEST == 0] = True
    at = np.flatnonzero(begins)
    size = np.diff(np.concatenate((at, [len(lowest)])))
    inside = row[at] >= 0
    at, size = at[inside], size[inside]
    return row[at], at - first[row[at]], size, lowest[at].view(np.int64)


def _stretches(texts: DataFrame, window: int) -> DataFrame:
    """``id, row, first, windows, bucket`` of every stretch of windows with one minimiser."""

    def find(batches):
        for batch in batches:
            for piece in slices(batch.column("text")):
                row, first, size, bucket = minimiser_stretches(piece, window)
                taken = pa.array(row + piece.first)
                columns = [batch.column("id").take(taken), batch.column("row").take(taken), *map(pa.array, (first, size, bucket))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "row", "first", "windows", "bucket"])

    return texts.mapInArrow(find, f"id {dict(texts.dtypes)['id']}, row long, first long, windows long, bucket long")


def _pack(texts: DataFrame, window: int) -> DataFrame:
    """The words of each stretch as one string."""
    kinds = f"id {dict(texts.dtypes)['id']}, row long, first long, bucket long, packed binary, parts long"

    def pack(batches):
        for batch in batches:
            text, stretches = batch.column("text").cast(pa.binary()), batch.column("stretches")
            source, first, bucket, packed, parts = [], [], [], [], []
            for i in range(len(batch)):
                words = text[i].as_py().split()
                for s in stretches[i].as_py():
                    source.append(i)
                    first.append(s["first"])
                    bucket.append(s["bucket"])
                    packed.append(b" ".join(words[s["first"]:s["first"] + s["windows"] + window - 1]))
                    parts.append(s["parts"])
            taken = pa.array(source, pa.int64())
            columns = [batch.column("id").take(taken), batch.column("row").take(taken), pa.array(first, pa.int64()), pa.array(bucket, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary()), pa.array(parts, pa.int64())],
                                             ["id", "row", "first", "bucket", "packed", "parts"])

    return texts.mapInArrow(pack, kinds)


def _window_digests(strings: DataFrame, window: int) -> DataFrame:
    """``id, row, first, part, digest`` of every window of the packed strings."""

    def digests(batches):
        for batch in batches:
            source, first, found = [], [], []
            for i, (text, at) in enumerate(zip(batch.column("packed").to_pylist(), batch.column("first").to_pylist())):
                own = [hashlib.md5(same).digest() for same in _windows(text, window)]
                source += [i] * len(own)
                first += range(at, at + len(own))
                found += own
            taken = pa.array(source, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(taken), batch.column("row").take(taken), pa.array(first, pa.int64()),
                                              batch.column("part").take(taken), pa.array(found, pa.binary())], ["id", "row", "first", "part", "digest"])

    return strings.mapInArrow(digests, f"id {dict(strings.dtypes)['id']}, row long, first long, part long, digest binary")


def _windows(text: bytes, window: int) -> list[bytes]:
    ends = list(accumulate(len(word) + 1 for word in text.split(b" ")))
    return [text[begin:end - 1] for begin, end in zip([0, *ends], ends[window - 1:])]


def earliest_holders(strings: dict[bytes, object], window: int) -> dict[bytes, list]:
    """For each window of each packed string, the smallest of the strings' ids among all that hold the same window."""
    lowest: dict[bytes, object] = {}
    for text in sorted(strings, key=strings.get):
        for same in _windows(text, window):
            lowest.setdefault(same, strings[text])
    return {text: [lowest[same] for same in _windows(text, window)] for text in strings}


def _bucket_spans(rows: list[tuple], window: int) -> Iterator[tuple]:
    """(id, row, first word, end) of the stretches of one bucket's windows that a smaller document holds."""
    strings: dict[bytes, object] = {}
    for own, _, _, text in rows:
        strings[text] = min(own, strings.get(text, own))
    holders = earliest_holders(strings, window)
    for own, row, first, text in rows:
        end = None
        for i, holder in enumerate(holders[text]):
            if holder < own:
                if end is None:
                    begin = first + i
                end = first + i + window
            elif end is not None:
                yield own, row, begin, end
                end = None
        if end is not None:
            yield own, row, begin, end


def _sorted_bucket_spans(strings: DataFrame, window: int) -> DataFrame:
    schema = f"id {dict(strings.dtypes)['id']}, row long, begin long, end long"

    def rows_of(batches):
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("bucket", "id", "row", "first", "packed")))

    def count(batches):
        kind, found = None, []

        def batch():
            columns = list(zip(*found)) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])], ["id", "row", "begin", "end"])

        def typed(batches):
            nonlocal kind
            for b in batches:
                kind = b.schema.field("id").type
                yield b

        for _, own in groupby(rows_of(typed(batches)), key=lambda r: r[0]):
            found += _bucket_spans([r[1:] for r in own], window)
            if len(found) > 10_000:
                yield batch()
                found = []
        if found:
            yield batch()

    return strings.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, schema)


def repeated_spans(documents: DataFrame, id_column: str = "doc_id", window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """Stretches of words (``id, row, begin, end``) whose windows also start in a document with a smaller id.

    ``row`` is a hash of the text, which tells rows with the same id apart.  Documents without an id are left out.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64("text").alias("row"), "text").where("id is not null and text is not null")
    stretches = stored(_stretches(texts, window))
    shared = (stretches.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
              .where("low < high").select("bucket", F.when(F.col("n") > crowded, F.expr(f"1 + n div {max(crowded, 1)}")).otherwise(0).alias("parts")))
    wanted = stretches.join(shared, "bucket").groupBy("id", "row").agg(F.collect_set(F.struct("first", "windows", "bucket", "parts")).alias("stretches"))
    packed = stored(_pack(texts.join(wanted, ["id", "row"]), window))
    columns = ["id", "row", "first", "bucket", "packed"]
    copied, unique = _copied_strings(packed.where("parts > 0"))
    # Each of these buckets holds more than ``crowded`` strings, so the list is short.
    full = unique.groupBy("bucket").count().where(F.col("count") > crowded).select("bucket")
    calm = unique.join(F.broadcast(full), "bucket", "left_anti")
    few = _sorted_bucket_spans(packed.where("parts = 0").select(columns).unionByName(calm.select(columns)), window)
    windows = stored(_window_digests(unique.join(F.broadcast(full), "bucket"), window))
    many = windows.join(_holders(windows), ["digest", "part"]).where("id > low")
    return (few.unionByName(copied.select("id", "row", F.col("first").alias("begin"), (F.col("first") + F.col("n_words")).alias("end")))
            .unionByName(many.select("id", "row", F.col("first").alias("begin"), (F.col("first") + window).alias("end"))))


def _copied_strings(strings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The packed strings that a document with a smaller id holds too, and those of the smallest documents."""
    strings = strings.withColumns({"part": F.expr("pmod(xxhash64(id), parts)"), "digest": F.unhex(F.md5("packed"))})
    copied = F.coalesce(F.col("id") > F.col("low"), F.lit(False))
    found = strings.join(_holders(strings), ["digest", "part"], "left").select(
        "id", "row", "first", "bucket", "part", copied.alias("copied"), F.when(~copied, F.col("packed")).alias("packed"),
        F.size(F.split(F.col("packed").cast("string"), " ")).alias("n_words"))
    found = stored(found)
    return found.where("copied"), found.where("not copied")


def _holders(rows: DataFrame) -> DataFrame:
    """The smallest id (``low``) for each ``digest`` that documents with different ids share.

    A digest's rows are dealt out by ``part``, so what very many documents share is spread over many tasks.
    """
    parts = rows.groupBy("digest", "part").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    whole = parts.groupBy("digest").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.collect_list("part").alias("parts"))
    return whole.where("low < high").select("digest", "low", F.explode("parts").alias("part"))


def drop_repeated_passages(documents: DataFrame, id_column: str = "doc_id", window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """Texts without the passages that a document with a smaller id holds: ``id_column, n_words, n_removed, text``.

    A word goes if any window over it also starts in such a document, judged on the texts as they came.  Kept words are
    joined by one space.  Null and empty texts have no words.  Documents without an id, and those with equal ids among
    each other, lose nothing.  Every row stays; other columns are ignored.
    """
    covered = repeated_spans(documents, id_column, window, crowded).groupBy("id", "row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64("text").alias("row"), "text")
    texts = texts.join(covered, ["id", "row"], "left").select("id", "text", "spans")

    def cut(batches):
        for batch in batches:
            text, held, rows = batch.column("text").cast(pa.binary()), batch.column("spans"), []
            for i in range(len(batch)):
                words = (text[i].as_py() or b"").split()
                n = len(words)
                if held[i].is_valid:
                    edges = np.zeros(n + 1, np.int64)
                    for span in held[i].as_py():
                        edges[span["begin"]] += 1
                        edges[span["end"]] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:n]) == 0).tolist()]
                rows.append((n, n - len(words), b" ".join(words)))
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.binary()).view(pa.string())], [id_column, "n_words", "n_removed", "text"])

    return texts.mapInArrow(cut, f"`{id_column}` {dict(texts.dtypes)['id']}, n_words long, n_removed long, text string")
