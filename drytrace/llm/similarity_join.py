"""Exact Jaccard self-join of documents on word shingles, by T-occurrence search with DivideSkip.

Two sets of sizes n and m with similarity s or more share at least T = s / (1 + s) * (n + m) shingles.  DivideSkip
parts the inverted lists of a set's shingles into long and short ones.  With L long lists a partner must occur T - L
times or more in the short lists: those are merged with a heap, and only what reaches that count is probed in the
long lists, by binary search.  Here the long lists of a set are its most common shingles, as many as leave T - L = 1
for the smallest partner, so only the short lists (a quarter of the shingles at similarity 0.75) are ever shuffled.

The work goes in these steps, all partitioned by hash:

1. Sets: each text becomes a set of shingle hashes; texts with equal sets form one class.
2. Common shingles: all shingles are counted, and those in more than ``common`` texts marked in a bitmap of fixed
   size.  It only sets the order of a set's shingles, which any false mark leaves consistent.
3. Short lists: inverted lists of each set's rarest shingles, without those that only one class has.
4. Star links: in each list some leaders are drawn, the same ones wherever they occur, and the other members checked
   against them.  This joins large groups of near copies without comparing all their pairs.  It is done twice, the
   second time for members outside the largest component of a list, with leaders from that component.
5. Remaining links: in lists that still hold more than one component, the members outside the largest component
   search all others.  Pairs within one component can't change the result and are skipped.  So are pairs whose
   sketches differ in more places than two similar sets can differ in shingles; no other pair is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.llm.components import connected_components
from drytrace.llm.stored import stored
from drytrace.llm.words import mixed, shingle_sets, slices
from drytrace.llm.workers import tidy

BITMAP_BITS = 25
KEYS_PER_BUCKET = 1 << 21
LIST_PART = 1024
LEADERS = 12
PIECE = 1 << 16
SKETCH_BITS = 512


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set; equal sets have equal names."""
    return int(np.add.reduce(mixed(shingles)).view(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """One bit per cell of a fixed grid: whether the cell holds an odd number of a set's shingles.

    Two sketches differ in no more places than their sets have shingles that only one of them holds.
    """
    cells = (shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=SKETCH_BITS) & 1).tobytes()


def may_be_similar(sketch: np.ndarray, n: int, sketches: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of several sets can be similar enough to one of ``n`` shingles, as far as the sketches tell."""
    total = sizes + n
    apart = np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
    return apart <= total - 2 * -(-percent * total // (100 + percent))


def _sets(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray]]:
    for piece in slices(batch.column("text")):
        yield from enumerate(shingle_sets(piece, length), piece.first)


def _short(n: int, percent: int) -> int:
    """How many of a set's n lists are short: a partner shares at least one of them."""
    return n - -(-percent * n // 100) + 1


def _by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    order = np.argsort(buckets, kind="stable")
    buckets, columns = buckets[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(buckets)]):
        if end > begin:
            yield int(buckets[begin]), *(c[begin:end] for c in columns)


def _located(shingles: np.ndarray, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A shingle's bucket (its highest bits) and its 32-bit key inside the bucket (the next ones)."""
    high = np.uint64(64 - bucket_bits)
    return ((shingles >> high).astype(np.int32),
            ((shingles >> np.uint64(32 - bucket_bits)) & np.uint64(0xFFFFFFFF)).astype(np.uint32))


def _describe_sets(texts: DataFrame, length: int) -> DataFrame:
    def describe(batches):
        for batch in batches:
            sizes, names = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            sketches = [None] * batch.num_rows
            for row, own in _sets(batch, length):
                if len(own):
                    sizes[row], names[row], sketches[row] = len(own), _set_id(own), _sketch(own)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), pa.array(names, mask=sizes == 0),
                                              pa.array(sketches, pa.binary())], ["id", "n_shingles", "set_id", "sketch"])

    return texts.mapInArrow(tidy(describe), "id long, n_shingles long, set_id long, sketch binary")


def _common_shingles(texts: DataFrame, length: int, bucket_bits: int, common: int) -> np.ndarray:
    """Bitmap over the first ``BITMAP_BITS`` bits of a shingle: whether more than ``common`` texts hold it."""

    def count(batches):
        for batch in batches:
            own = [s for _, s in _sets(batch, length)]
            rows = {"bucket": [], "once": [], "keys": [], "counts": []}
            for bucket, keys in _by_bucket(*_located(np.concatenate(own or [np.empty(0, np.uint64)]), bucket_bits)):
                keys, counts = np.unique(keys, return_counts=True)
                rows["bucket"].append(bucket)
                rows["once"].append(keys[counts == 1].tobytes())
                rows["keys"].append(keys[counts > 1].tobytes())
                rows["counts"].append(counts[counts > 1].astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["bucket"], pa.int32()), *(pa.array(rows[k], pa.binary()) for k in ("once", "keys", "counts"))],
                list(rows))

    def mark(table: pa.Table) -> pa.Table:
        once, keys, counts = (np.frombuffer(b"".join(table[k].to_pylist()), np.uint32) for k in ("once", "keys", "counts"))
        counts = np.concatenate([np.ones(len(once), np.uint32), counts])
        keys, place = np.unique(np.concatenate([once, keys]), return_inverse=True)
        often = keys[np.bincount(place, counts, minlength=len(keys)) > common]
        bits = np.zeros(1 << (BITMAP_BITS - bucket_bits), bool)
        bits[often >> np.uint32(32 - BITMAP_BITS + bucket_bits)] = True
        return pa.table({"bucket": table["bucket"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    marks = (texts.mapInArrow(tidy(count), "bucket int, once binary, keys binary, counts binary")
             .groupBy("bucket").applyInArrow(mark, "bucket int, bits binary"))
    bitmap = np.zeros((1 << bucket_bits, 1 << (BITMAP_BITS - bucket_bits - 3)), np.uint8)
    for row in marks.collect():
        bitmap[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def _short_lists(texts: DataFrame, length: int, percent: int, bucket_bits: int, bitmap) -> DataFrame:
    """Inverted lists over each set's rarest shingles: one row per (list, set), for lists of two sets or more."""

    def post(batches):
        marks = bitmap.value
        for batch in batches:
            seen, shingles, names = set(), [], []
            for _, own in _sets(batch, length):
                if len(own) and (name := _set_id(own)) not in seen:
                    seen.add(name)
                    at = (own >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                    is_common = (marks[at >> 3] >> (7 - (at & 7))) & 1
                    rare = own[is_common == 0][:(p := _short(len(own), percent))]
                    own = np.concatenate([rare, own[is_common == 1][:p - len(rare)]])
                    shingles.append(own)
                    names.append(np.full(len(own), name, np.int64))
            rows = list(_by_bucket(*_located(np.concatenate(shingles), bucket_bits), np.concatenate(names))) if names else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()),
                 *(pa.array([r[k].tobytes() for r in rows], pa.binary()) for k in (1, 2))], ["bucket", "keys", "sets"])

    def shared(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint32)
        names = np.frombuffer(b"".join(table["sets"].to_pylist()), np.int64)
        order = np.lexsort((names, keys))
        keys, names = keys[order], names[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])
        keys, names = keys[new], names[new]
        held = np.zeros(len(keys), bool)
        held[1:] = keys[1:] == keys[:-1]
        held[:-1] |= held[1:].copy()
        lists = keys[held].astype(np.int64) | (np.int64(table["bucket"][0].as_py()) << 32)
        return pa.table({"list": lists, "set_id": names[held]})

    return (texts.mapInArrow(tidy(post), "bucket int, keys binary, sets binary")
            .groupBy("bucket").applyInArrow(shared, "list long, set_id long"))


def overlap_reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough: the smaller one's members are probed in the larger by bisection."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < percent * len(b):
        return False
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    both = int(np.count_nonzero(b[at] == a))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _marked(names: DataFrame) -> np.ndarray:
    """Bitmap of fixed size over the lowest ``BITMAP_BITS`` bits of all set names in a table."""
    place = F.col("set_id").bitwiseAND((1 << BITMAP_BITS) - 1)
    parts = (names.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND((1 << 15) - 1).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmap = np.zeros((1 << (BITMAP_BITS - 15), 1 << 12), np.uint8)
    for row in parts.collect():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()


def _full_sets(needed: DataFrame, texts: DataFrame, classes: DataFrame, length: int) -> DataFrame:
    """The whole shingle sets of some classes; a bitmap keeps most others back while the texts are read."""
    bitmap = texts.sparkSession.sparkContext.broadcast(_marked(needed))

    def gather(batches):
        marks = bitmap.value
        for batch in batches:
            rows, names, sets = [], [], []
            for row, own in _sets(batch, length):
                if len(own):
                    name = _set_id(own)
                    at = name & ((1 << BITMAP_BITS) - 1)
                    if marks[at >> 3] >> (at & 7) & 1:
                        rows.append(row)
                        names.append(name)
                        sets.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int64())), pa.array(names, pa.int64()),
                                              pa.array(sets, pa.binary())], ["first_id", "set_id", "shingles"])

    return stored(texts.mapInArrow(tidy(gather), "first_id long, set_id long, shingles binary")
                       .join(needed.join(classes, "set_id"), ["set_id", "first_id"]).select("set_id", "shingles"))


def _verified(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole shingle sets are similar enough; pairs without sets are left out."""

    def probe(batches):
        for batch in batches:
            left, right = batch.column("x"), batch.column("y")
            good = [overlap_reaches(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                    for x, y in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (pairs.join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
            .join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
            .select("a", "b", "x", "y").mapInArrow(tidy(probe), "a long, b long"))


def _enough_shared(pairs: DataFrame, percent: int) -> DataFrame:
    """Keep pairs (a, b) of sets with ``n_a`` and ``n_b`` shingles that share T - L short lists or more.

    What two sets share beyond their short lists is at most the larger number of long lists.
    """
    overlap = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / F.lit(100 + percent) - 1e-9)
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    long_lists = F.ceil(percent * larger / F.lit(100) - 1e-9) - 1
    return pairs.where((100 * smaller >= percent * larger) & (F.col("shared") >= overlap - long_lists)).select("a", "b")


class _Lists:
    """The inverted lists of one bucket, their members ordered by component: the largest of all components comes last."""

    def __init__(self, table: pa.Table):
        lists, sets, n, components, weights = (table[c].to_numpy() for c in ("list", "set_id", "n", "component", "weight"))
        self.order = order = np.lexsort((sets, components, weights, lists))
        lists, self.sets, self.n, self.components = lists[order], sets[order], n[order], components[order]
        changes = lists[1:] != lists[:-1]
        self.starts = np.flatnonzero(np.concatenate(([True], changes)))
        sizes = np.diff(np.append(self.starts, len(lists)))
        self.of = np.repeat(np.arange(len(self.starts)), sizes)
        self.ends = np.repeat(self.starts + sizes, sizes)
        runs = np.append(np.flatnonzero(np.concatenate(([True], changes | (self.components[1:] != self.components[:-1])))), len(lists))
        self.run_ends = np.repeat(runs[1:], np.diff(runs))
        self.main = self.run_ends == self.ends

    def pieces(self) -> Iterator[tuple[int, int]]:
        """Bounds of runs of whole lists with about ``PIECE`` members, so that work on one needs little memory."""
        begin = 0
        while begin < len(self.sets):
            end = int(self.ends[min(begin + PIECE, len(self.sets)) - 1])
            yield begin, end
            begin = end


def _star_pairs(lists: DataFrame, percent: int, first: bool) -> DataFrame:
    """Members of lists with drawn leaders that they share enough lists with.

    A draw ranks all sets by a hash, so its leader is the same set in most lists of a group.  The first time every
    member is paired; later only those outside a list's largest component.
    """

    def lead(table: pa.Table) -> pa.Table:
        own = _Lists(table)
        return pa.concat_tables([paired(own, begin, end) for begin, end in own.pieces()])

    def paired(own: _Lists, begin: int, end: int) -> pa.Table:
        names, one, sets = np.unique(own.sets[begin:end], return_index=True, return_inverse=True)
        n = own.n[begin:end][one]
        of, main = own.of[begin:end] - own.of[begin], own.main[begin:end]
        starts = own.starts[own.of[begin]:own.of[end - 1] + 1] - begin
        codes, places = [], []
        for draw in range(LEADERS) if first else range(LEADERS, 2 * LEADERS):
            rank = (mixed(names.view(np.uint64) ^ mixed(np.full(1, draw + 1, np.uint64))) >> np.uint64(1))[sets]
            if not first:
                rank[~main] = np.uint64(1 << 63)
            lowest = np.flatnonzero(rank == np.minimum.reduceat(rank, starts)[of])
            leaders = sets[lowest[np.searchsorted(lowest, starts)]][of]
            follows = (leaders != sets) & (first | ~main)
            x, y = sets[follows], leaders[follows]
            codes.append(np.minimum(x, y) * len(names) + np.maximum(x, y))
            places.append(of[follows])
        codes, places = np.concatenate(codes), np.concatenate(places)
        order = np.lexsort((codes, places))
        codes, places = codes[order], places[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (places[1:] != places[:-1])
        codes, shared = np.unique(codes[new], return_counts=True)
        a, b = codes // len(names), codes % len(names)
        return pa.table({"a": names[a], "b": names[b], "n_a": n[a], "n_b": n[b], "shared": shared})

    counted = (lists.groupBy(F.shiftright("list", 32)).applyInArrow(lead, "a long, b long, n_a long, n_b long, shared long")
               .groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared")))
    return _enough_shared(counted, percent)


def _remaining_pairs(lists: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different components that share T - L short lists or more.

    Of two components the smaller one's sets search the other's, so a search sees all lists that a pair shares.  One
    search holds a bounded part of any list.
    """
    longest = lists.groupBy("list").count().agg(F.max("count")).first()[0] or 0
    ranges = -(-longest // LIST_PART)

    def spread(table: pa.Table) -> pa.Table:
        own, rows = _Lists(table), []
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(own.sets), -1)[own.order]
        for place in np.flatnonzero(~own.main).tolist():
            others = np.arange(own.run_ends[place], own.ends[place])
            others = others[may_be_similar(sketches[place], own.n[place], sketches[others], own.n[others], percent)]
            others = others[np.argsort(own.sets[others])]
            parts = own.sets[others] % ranges
            rows += [(own.sets[place], own.n[place], part, own.sets[x].tobytes(), own.n[x].tobytes())
                     for part in np.unique(parts).tolist() for x in (others[parts == part],)]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64()] * 3 + [pa.binary()] * 2
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["a", "n_a", "part", "sets", "sizes"])

    searches = (lists.join(classes.select("set_id", "sketch"), "set_id").groupBy(F.shiftright("list", 32)).applyInArrow(spread, "a long, n_a long, part long, sets binary, sizes binary")
                .groupBy("a", "n_a", "part").agg(F.collect_list("sets").alias("lists"), F.collect_list("sizes").alias("sizes")))

    def search(batches):
        for batch in batches:
            found = []
            for a, n_a, short_lists, sizes in zip(*(batch.column(c).to_pylist() for c in ("a", "n_a", "lists", "sizes"))):
                short_lists = [np.frombuffer(x, np.int64).tolist() for x in short_lists]
                size_of = {}
                for members, own in zip(short_lists, sizes):
                    size_of.update(zip(members, np.frombuffer(own, np.int64).tolist()))
                for b, places in groupby(heapq.merge(*short_lists)):
                    small, large = sorted((n_a, size_of[b]))
                    overlap, long_lists = -(-percent * (small + large) // (100 + percent)), -(-percent * large // 100) - 1
                    if 100 * small >= percent * large and sum(1 for _ in places) >= overlap - long_lists:
                        found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[], []])], ["a", "b"])

    return searches.mapInArrow(tidy(search), "a long, b long")


def _with_components(lists: DataFrame, links: DataFrame) -> DataFrame:
    """Set each member's component and the component's size (``weight``), and keep lists of more than one component."""
    components = connected_components(links)
    weights = components.groupBy("component").agg(F.count("*").alias("weight"))
    named = (lists.select("list", "set_id", "n").join(components.join(weights, "component").withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("list", "set_id", "n", F.coalesce("component", "set_id").alias("component"), F.coalesce("weight", F.lit(1)).alias("weight")))
    several = named.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(named.join(several.select("list"), "list", "left_semi"))


def jaccard_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 5,
                   percent: int = 75, common: int = 32) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more, directly or by links.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and ``component_id``, the smallest id
    reachable by links, its own included.  Words are separated by ASCII white space, with A-Z folded to lower case.
    A text with fewer than ``length`` words counts as one shingle.  Rows without words or text have an empty set and
    link with nothing; repeated ids give repeated rows; rows with a null id keep a null ``component_id`` unless they
    are linked.  Other columns of the input are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = stored(_describe_sets(texts, length))
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    bucket_bits = min(16, max(6, int(total // KEYS_PER_BUCKET).bit_length()))
    classes = stored(described.where("set_id is not null and id is not null")
                          .groupBy("set_id").agg(F.min("id").alias("first_id"), F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch")))

    spark = documents.sparkSession
    bitmap = spark.sparkContext.broadcast(_common_shingles(texts, length, bucket_bits, common))
    lists = stored(_short_lists(texts, length, percent, bucket_bits, bitmap).join(classes, "set_id")
                        .select("list", "set_id", "n", F.lit(0).cast("long").alias("component"), F.lit(0).cast("long").alias("weight")))
    pairs = stored(_star_pairs(lists, percent, True))
    full = _full_sets(_ends(pairs), texts, classes, length)
    links = stored(_verified(pairs, full, percent))
    lists = _with_components(lists, links)
    links = stored(links.unionByName(_verified(_star_pairs(lists, percent, False), full, percent)))
    pairs = stored(_remaining_pairs(_with_components(lists, links), classes, percent))
    unseen = stored(_ends(pairs).join(full, "set_id", "left_anti"))
    if not unseen.isEmpty():
        full = full.unionByName(_full_sets(unseen, texts, classes, length))
    components = connected_components(links.unionByName(_verified(pairs, full, percent)))

    grouped = (classes.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("set_id", "first_id", F.coalesce("component", "set_id").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set_id", "component_id")
    return (described.join(named, "set_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
