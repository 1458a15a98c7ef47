"""Near-duplicate embeddings by NN-descent on short codes, with exact links inside the groups that it finds.

Vectors travel as codes of one byte per component, together with the angle by which the code is off.  A neighbour graph
is started from vectors that fall on the same side of some random planes, and then refined: the neighbours of a vector
are compared with each other, since a neighbour's neighbour is likely to be one too.  Neighbours further away than twice
the linking angle are left out, as no vector between them can link to both.

The errors of two codes bound the error of their cosine, so most pairs are certain links or certainly none.  Only for the
few pairs in between are the vectors themselves fetched.  All links found are joined into groups, which enlarges a full
neighbour list to the whole group, and each group is compared exactly, block by block.  A sample of vectors is compared
with all others to audit the recall; while it is short, the search goes on with longer lists and new planes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from drytrace.llm.components import connected_components
from drytrace.llm.stored import stored
from drytrace.session import sized_broadcast

#: Vectors on the same side of all planes: so many on average, and so many compared at once at most.
SIDE = 1024
CHUNK = 2048
BLOCK = 1024
TABLES = 4
MOST_TABLES = 64
#: The audit takes more vectors until so many of them have links, but no more than ``FEW_LINKS``, or the last size is reached.
AUDIT_SIZES = (1024, 4096, 16384)
AUDIT_LINKED = 400
AUDIT_BYTES = 64_000_000
FEW_LINKS = 50
#: Cosines of codes are computed in single precision.
ROUNDING = 1e-5
NEAR, LINK, UNSURE = 0, 1, 2
EDGES = "a long, b long, cosine float, kind byte"


def _matrix(column: pa.Array, dtype: str) -> np.ndarray:
    """The rows of a binary column as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(n, -1) if n else np.empty((0, 1), dtype)


def _units(column: pa.Array, dtype: str) -> np.ndarray:
    """The vectors of a binary column in double precision and of length 1."""
    x = _matrix(column, dtype).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def packed_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, str]:
    """All rows as ``id`` and ``vector`` (bytes of single or double precision, as in the input), and the vectors' numpy type.

    Null and zero vectors, those with null or non-finite components, and those without an id become null.  Shorter
    vectors count as if filled up with zeros.
    """
    kind = vectors.schema[vector_column].dataType
    dtype = "float32" if isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType) else "float64"
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast("array<float>" if dtype == "float32" else "array<double>").alias("vector"))
    usable = (F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.select("id", F.when(usable, F.col("vector")).alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    def pack(batches):
        for batch in batches:
            full = [np.pad(x.values.to_numpy(zero_copy_only=False), (0, width - len(x))).astype(dtype).tobytes() if x.is_valid else None
                    for x in batch.column("vector")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(full, pa.binary())], ["id", "vector"])

    return rows.mapInArrow(pack, "id long, vector binary"), dtype


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of one byte per component, and the angle between each vector and its code."""
    codes = np.rint(unit * (127 / np.abs(unit).max(axis=1, keepdims=True))).astype(np.int8)
    back = codes / np.linalg.norm(codes.astype(np.float64), axis=1, keepdims=True)
    return codes, 2 * np.arcsin(np.minimum(np.linalg.norm(back - unit, axis=1) / 2, 1))


def cosine_bounds(cosine: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest cosine of two vectors, from that of their codes and the sum of the codes' errors."""
    widest = np.arccos(np.clip(cosine - ROUNDING, -1, 1)) + error
    closest = np.arccos(np.clip(cosine + ROUNDING, -1, 1)) - error
    return np.cos(np.minimum(widest, np.pi)), np.cos(np.maximum(closest, 0))


def compared(ids: np.ndarray, codes: np.ndarray, errors: np.ndarray, k: int, threshold: float) -> list[np.ndarray]:
    """Compare some vectors with each other; returns the columns of ``EDGES``.

    ``NEAR`` edges lead from a vector to its ``k`` best partners.  ``LINK`` edges lead to the first vector that certain
    links reach.  An ``UNSURE`` edge is a vector's best partner that may be linked and isn't reached otherwise.
    """
    none = [np.empty(0, t) for t in (np.int64, np.int64, np.float32, np.int8)]
    if len(ids) < 2:
        return none
    x = codes.astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    furthest = math.cos(min(2 * math.acos(threshold), math.pi)) - ROUNDING
    some = np.flatnonzero(cosine.max(axis=1) >= furthest)
    if not len(some):
        return none
    ids, errors, cosine = ids[some], errors[some], cosine[np.ix_(some, some)]
    k = min(k, len(ids) - 1)
    # Among equally near partners each row prefers others, so that no vector of a group of copies is everyone's neighbour.
    preference = np.random.default_rng(len(ids)).random(2 * len(ids), np.float32) * np.float32(ROUNDING)
    best = np.argpartition(np.lib.stride_tricks.sliding_window_view(preference, len(ids))[:len(ids)] - cosine, k - 1, axis=1)[:, :k]
    value = np.take_along_axis(cosine, best, axis=1)
    row, place = np.nonzero(value >= furthest)
    edges = [(ids[row], ids[best[row, place]], value[row, place], NEAR)]

    # Below the first bound no pair can be linked, whatever its codes' errors.
    a, b = np.nonzero(cosine >= cosine_bounds(np.float64(threshold), -2 * errors.max())[0] - 2 * ROUNDING)
    if len(a):
        low, high = cosine_bounds(cosine[a, b].astype(np.float64), errors[a] + errors[b])
        sure, maybe = low >= threshold, (low < threshold) & (high >= threshold)
        first = reached_first(len(ids), a[sure], b[sure])
        linked = np.flatnonzero(first != np.arange(len(ids)))
        edges.append((ids[linked], ids[first[linked]], np.ones(len(linked), np.float32), LINK))
        a, b = a[maybe], b[maybe]
        apart = first[a] != first[b]
        a, b = a[apart], b[apart]
        order = np.lexsort((-cosine[a, b], a))
        _, at = np.unique(a[order], return_index=True)
        a, b = a[order][at], b[order][at]
        edges.append((ids[a], ids[b], cosine[a, b], UNSURE))
    return [np.concatenate([e[i] for e in edges]) for i in range(3)] + [np.repeat(np.array([e[3] for e in edges], np.int8), [len(e[0]) for e in edges])]


def reached_first(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that it reaches by the edges from ``a`` to ``b``, which go both ways."""
    first = np.arange(n)
    while True:
        lower = first.copy()
        np.minimum.at(lower, a, first[b])
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    types = pa.int64(), pa.int64(), pa.float32(), pa.int8()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "cosine", "kind"])


def plane_tables(bits: int, threshold: float, recall: float) -> int:
    """How many sets of ``bits`` random planes put two vectors at the threshold on one side at least once, with chance ``recall``."""
    if not bits:
        return 1
    together = (1 - math.acos(max(-1.0, min(threshold, 1.0))) / math.pi) ** bits
    needed = math.log(1 - min(recall, 0.9999)) / math.log1p(-together) if 0 < together < 1 else 1 if together else MOST_TABLES
    return max(TABLES, min(math.ceil(needed), MOST_TABLES))


def _start(units: DataFrame, dtype: str, n: int, k: int, seed: int, threshold: float, recall: float) -> DataFrame:
    """First neighbours: partners on the same side of random planes, compared in chunks of bounded size."""
    bits = max(0, int(n // SIDE).bit_length() - 1)
    tables = plane_tables(bits, threshold, recall)

    def place(batches):
        for batch in batches:
            x = _units(batch.column("vector"), dtype)
            codes, errors = encode(x)
            codes, errors = pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors, pa.float32())
            for table in range(tables):
                planes = np.random.default_rng([seed, table]).standard_normal((x.shape[1], bits))
                side = (x @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(len(x), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(side * tables + table, pa.int64()), batch.column("id"), codes, errors], ["side", "id", "code", "error"])

    placed = units.select("id", "vector").mapInArrow(place, "side long, id long, code binary, error float")
    crowded = stored(placed.groupBy("side").count().where(F.col("count") > CHUNK).select("side", F.ceil(F.col("count") * 1.25 / CHUNK).alias("chunks")))
    chunked = (placed.join(sized_broadcast(crowded), "side", "left")
               .withColumn("chunk", F.pmod(F.xxhash64("id", "side"), F.coalesce("chunks", F.lit(1)))))

    def compare(group: pa.Table) -> pa.Table:
        found = compared(group["id"].to_numpy(), _matrix(group["code"], "int8"), group["error"].to_numpy().astype(np.float64), k, threshold)
        return pa.Table.from_batches([_batch(found)])

    return chunked.select("side", "chunk", "id", "code", "error").groupBy("side", "chunk").applyInArrow(compare, EDGES)


def _best(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` best neighbours of each vector, from edges in either direction; ties are drawn, so that no vector is everyone's neighbour."""
    both = edges.select("a", "b", "cosine").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")).repartition("a")
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), F.xxhash64("a", "b"))
    return both.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _descend(graph: DataFrame, units: DataFrame, dtype: str, k: int, threshold: float) -> DataFrame:
    """Compare the neighbours of each vector with each other."""

    def shorten(batches):
        for batch in batches:
            codes, errors = encode(_units(batch.column("vector"), dtype)) if len(batch) else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors, pa.float32())], ["b", "code", "error"])

    codes = units.select("id", "vector").mapInArrow(shorten, "b long, code binary, error float")
    lists = graph.select("a", "b").join(codes, "b").groupBy("a").agg(F.collect_list(F.struct("b", "code", "error")).alias("near")).select("near")

    def compare(batches):
        for batch in batches:
            near = batch.column("near")
            members, at = near.flatten(), near.offsets.to_numpy()
            ids, errors = members.field("b").to_numpy(), members.field("error").to_numpy().astype(np.float64)
            codes, at = _matrix(members.field("code"), "int8"), at - at[0]
            found = [compared(ids[i:j], codes[i:j], errors[i:j], k, threshold) for i, j in zip(at[:-1], at[1:])]
            if found:
                yield _batch([np.concatenate(c) for c in zip(*found)])

    return lists.mapInArrow(compare, EDGES)


def _confirmed(unsure: DataFrame, units: DataFrame, dtype: str, threshold: float) -> DataFrame:
    """Those of some pairs whose vectors have a cosine of ``threshold`` or more in double precision."""
    pairs = unsure.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = (pairs.join(units.select(F.col("id").alias("a"), F.col("vector").alias("left")), "a")
             .join(units.select(F.col("id").alias("b"), F.col("vector").alias("right")), "b").select("a", "b", "left", "right"))

    def check(batches):
        for batch in batches:
            if len(batch):
                linked = (_units(batch.column("left"), dtype) * _units(batch.column("right"), dtype)).sum(axis=1) >= threshold
                yield batch.select(["a", "b"]).filter(pa.array(linked))

    return pairs.mapInArrow(check, "a long, b long")


def _audit(units: DataFrame, dtype: str, threshold: float, size: int) -> DataFrame:
    """Links of a sample of vectors, found by comparing it with every vector: ``a``, ``b``, and whether ``a`` has ``few`` links.

    Vectors with more than ``FEW_LINKS`` links give some of them.
    """
    sample = units.select("id", "vector").orderBy(F.xxhash64("vector")).limit(size).toArrow()
    shared = units.sparkSession.sparkContext.broadcast((sample["id"].to_numpy(), _units(sample["vector"], dtype)))

    def compare(batches):
        ids, matrix = shared.value
        counts, partners = np.zeros(len(ids), np.int64), {}
        for batch in batches:
            every, vectors = batch.column("id").to_numpy(), _units(batch.column("vector"), dtype) if len(batch) else None
            for at in range(0, len(every), 256):
                own = every[at:at + 256]
                query, row = np.nonzero((matrix @ vectors[at:at + 256].T >= threshold) & (ids[:, None] != own[None, :]))
                counts += np.bincount(query, minlength=len(ids))
                for q, other in zip(query.tolist(), own[row].tolist()):
                    known = partners.setdefault(q, [])
                    if len(known) < FEW_LINKS:
                        known.append(other)
        yield pa.RecordBatch.from_arrays([pa.array(ids[list(partners)], pa.int64()), pa.array(counts[list(partners)], pa.int64()),
                                          pa.array(list(partners.values()), pa.list_(pa.int64()))], ["a", "links", "partners"])

    found = units.select("id", "vector").mapInArrow(compare, "a long, links long, partners array<long>")
    return (found.groupBy("a").agg((F.sum("links") <= FEW_LINKS).alias("few"), F.flatten(F.collect_list("partners")).alias("partners"))
            .select("a", "few", F.explode(F.slice("partners", 1, FEW_LINKS)).alias("b")))


def _audited_links(units: DataFrame, dtype: str, n: int, threshold: float) -> DataFrame:
    """An audit that holds enough vectors with few links, as far as the table and ``AUDIT_BYTES`` allow."""
    most = max(1, AUDIT_BYTES // (8 * (units.select(F.octet_length("vector")).first()[0] // np.dtype(dtype).itemsize)))
    for size in AUDIT_SIZES:
        audited = stored(_audit(units, dtype, threshold, min(size, most)))
        if size >= min(n, most) or audited.where("few").select("a").distinct().count() >= AUDIT_LINKED:
            break
    return audited


def audited_recall(audited: DataFrame, components: DataFrame) -> float:
    """Share of an audited vector's links that lie within a group, averaged over vectors.

    Vectors with few links and those of large groups are averaged apart, and the lower figure counts; 1 without any link.
    """
    found = (audited.join(components.select(F.col("node").alias("a"), F.col("component").alias("of_a")), "a", "left")
             .join(components.select(F.col("node").alias("b"), F.col("component").alias("of_b")), "b", "left"))
    shares = found.groupBy("few", "a").agg(F.avg(F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False)).cast("double")).alias("share"))
    return min((r.share for r in shares.groupBy("few").agg(F.avg("share").alias("share")).collect()), default=1.0)


def block_pairs(blocks: DataFrame) -> DataFrame:
    """Every block (component, blocks, block, members) with each block of its component, as ``left`` and ``right``.

    Blocks are sent to their partners by number, so the pairs of one large component are spread over all tasks.
    """
    sent = blocks.select("component", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("members").alias("left"))
    return sent.join(blocks.select("component", "block", F.col("members").alias("right")), ["component", "block"]).select("left", "right")


def _links_within(groups: DataFrame, dtype: str, threshold: float) -> DataFrame:
    """Exact number of linked vectors for each member of a group (component, id, vector, copies)."""
    large = stored(groups.groupBy("component").count().where(F.col("count") > BLOCK).select("component", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    blocks = (groups.join(sized_broadcast(large), "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).groupBy("component", "blocks", "block")
              .agg(F.collect_list(F.struct("id", "copies", "vector")).alias("members")))
    blocks = stored(blocks)

    def count(batches):
        for batch in batches:
            ids, links = [], []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = left.values, right.values
                own, other = left.field("id").to_numpy(), right.field("id").to_numpy()
                linked = (_units(left.field("vector"), dtype) @ _units(right.field("vector"), dtype).T >= threshold) & (own[:, None] != other[None, :])
                ids.append(own)
                links.append(linked @ right.field("copies").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (ids, links)], ["id", "links"])

    return block_pairs(blocks).mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def linked_components(units: DataFrame, dtype: str, n: int, threshold: float, neighbours: int, passes: int, recall: float, rounds: int) -> DataFrame:
    """Groups of vectors joined by links (``node``, ``component``), searched until the audited recall suffices."""
    audited = _audited_links(units, dtype, n, threshold)
    links = graph = None
    reached = 0.0
    for turn in range(rounds):
        k = neighbours << min(turn, 3)
        found = stored(_start(units, dtype, n, max(2, k // 2), turn, threshold, recall))
        steps, near = [found], found.where(F.col("kind") == NEAR).drop("kind")
        graph = stored(_best(near if graph is None else graph.unionByName(near), k))
        for _ in range(passes):
            found = stored(_descend(graph, units, dtype, min(k, 5), threshold))
            steps.append(found)
            graph = stored(_best(graph.unionByName(found.where(F.col("kind") == NEAR).drop("kind")), k))
        for found in steps:
            close = found.where(F.col("kind") == LINK).select("a", "b").unionByName(_confirmed(found.where(F.col("kind") == UNSURE), units, dtype, threshold))
            links = close if links is None else links.unionByName(close)
        links = stored(links.distinct())
        components = connected_components(links)
        reached = audited_recall(audited, components)
        if reached >= recall:
            return components
    raise RuntimeError(f"similar vectors: {reached:.1%} of the audited links were found in {rounds} rounds, {recall:.1%} were asked for; allow more rounds")


def similar_groups(vectors: DataFrame, threshold: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding", neighbours: int = 10,
                   passes: int = 2, recall: float = 0.98, rounds: int = 12) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more, in double precision.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable by links, its own included) and ``kept`` (whether that is its own).  Unusable vectors (see
    ``packed_vectors``) link with nothing.  Rows with equal vectors are linked, whether or not they share an id.
    The search is approximate: it goes on until ``audited_recall`` reaches ``recall``, and fails if ``rounds`` don't suffice.
    """
    packed, dtype = packed_vectors(vectors, id_column, vector_column)
    rows, digest = stored(packed), F.unhex(F.md5("vector")).alias("digest")
    units = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("smallest"), F.count("*").alias("copies"))
                   .withColumn("id", F.monotonically_increasing_id()))
    n = units.count()
    linked = units.where("copies > 1").select(digest, F.col("smallest").alias("component_id"), (F.col("copies") - 1).alias("n_links"))
    if n > 1:
        members = stored(linked_components(units, dtype, n, threshold, neighbours, passes, recall, rounds).withColumnRenamed("node", "id").join(units, "id"))
        named = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
        counted = (members.select("component", "id", "copies", digest).join(_links_within(members, dtype, threshold), "id").join(named, "component")
                   .select("digest", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links")))
        linked = counted.unionByName(linked.join(members.select(digest), "digest", "left_anti"))
    return (rows.select("id", digest).join(linked, "digest", "left").withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))
