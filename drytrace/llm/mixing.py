"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

Each source's documents are put in random but repeatable order and cut into blocks of equal numbers of words.  The mix
is a sequence of slots of one block each.  Slot i takes the fractional part of i times the golden ratio and looks up
which source's share of all slots holds that point, so every stretch of the mix comes close to the targets.  A small
source has shorter blocks and so more slots for the same target.
The n-th slot of a source takes its n-th block and starts again after the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drytrace.llm.stored import stored
from drytrace.session import cut_lineage

SPACES = r"[\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACES)
    edges = (F.get(parts, F.lit(0)) == "").cast("int") + ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
    return (F.size(parts) - edges).cast("long")


def preceding_total(rows: DataFrame, key: str, bucket: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same key.

    Rows are summed within buckets first and the buckets' totals added on, so a key with a third of all rows is spread
    over as many tasks as it has buckets.  ``bucket`` must rise with ``order``.
    """
    rows = rows.withColumn("_bucket", bucket).withColumn("_value", value)
    buckets = rows.groupBy(key, "_bucket").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(key, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    return (rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0))).join(buckets, [key, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_bucket", "_value", "_before", "_inside"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """Words that each source gives to the mix: adds ``number``, ``weight`` and ``target`` to (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share the total size by them.  A target stops at
    ``most_passes`` times its source's size, and the excess goes to the others by weight until none is above.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sizes.withColumn("number", turn)
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights)).cast("double"))
               .withColumn("most", most_passes * F.col("source_size")))
    sources = cut_lineage(sources)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, capped = 0.0, -1
    while True:
        above = F.col("most") <= per_weight * F.col("weight")
        n, taken, weight = sources.agg(F.count_if(above), F.sum(F.when(above, F.col("most"))), F.sum(F.when(~above, F.col("weight")))).first()
        if n == capped or not weight:
            break
        capped, per_weight = n, (total - (taken or 0)) / weight
    return sources.withColumn("target", F.least(F.col("most").cast("double"), per_weight * F.col("weight"))).drop("most")


def block_of(place: str, size: str = "source_size", blocks: str = "blocks") -> Column:
    """The block of word ``place`` when ``size`` words make ``blocks`` blocks, the first ones a word longer where needed.

    The arguments are SQL expressions of whole numbers.  No product exceeds the size, so sources of any size fit.
    """
    edge = f"({size} % {blocks}) * ({size} div {blocks} + 1)"
    return F.expr(f"if({place} < {edge}, ({place}) div ({size} div {blocks} + 1), {size} % {blocks} + ({place} - {edge}) div ({size} div {blocks}))")


def first_word(block: str, size: str = "source_size", blocks: str = "blocks") -> Column:
    """The first word of a block, see ``block_of``."""
    return F.expr(f"({block}) * ({size} div {blocks}) + least({block}, {size} % {blocks})")


def mix_schedule(documents: DataFrame, row: Column, id_column: str, text_column: str, source_column: str, block_words: int,
                 most_passes: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the pieces of them that the mix takes; ``row`` tells documents apart.

    A piece is the part of a document in one block: ``slot`` (its place in the mix), ``pass`` (how often the source had
    been used up before), ``row``, and the range of words from ``word`` on, ``words`` long.
    """
    sized = documents.select(row.alias("row"), F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"))
    sized = cut_lineage(sized)
    sources = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), most_passes=most_passes))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    block = max(1, min(block_words, total // 100_000))

    drawn = (sources.where("target > 0").withColumn("blocks", F.expr(f"(source_size - 1) div {block} + 1"))
             .withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size")))
    n_slots = round(drawn.agg(F.sum("slots")).first()[0] or 0)
    shares = (drawn.withColumn("high", F.sum("slots").over(Window.orderBy("number")))
              .withColumn("all", F.sum("slots").over(Window.partitionBy())))
    shares = (shares.select("number", "blocks", (F.lag("high", 1, 0.0).over(Window.orderBy("number")) / F.col("all")).alias("low"),
                            (F.col("high") / F.col("all")).alias("high")))
    by_bin = shares.withColumn("bin", F.explode(F.sequence(F.floor(F.col("low") * BINS), F.floor(F.col("high") * BINS))))
    point = F.col("slot") * F.lit(GOLDEN) % 1
    slots = (documents.sparkSession.range(n_slots).withColumnRenamed("id", "slot").withColumn("point", point)
             .withColumn("bin", F.floor(F.col("point") * BINS)).join(by_bin, "bin").where("low <= point and point < high"))
    ranked = preceding_total(slots, "number", F.shiftright("slot", 16), ["slot"], F.lit(1), "rank")
    # A point set is even up to a few points, so a source at its limit may be drawn once or twice too often.
    taken = (ranked.select("slot", "number", (F.col("rank") % F.col("blocks")).alias("block"), F.floor(F.col("rank") / F.col("blocks")).alias("pass"))
             .where(F.col("pass") < most_passes))

    numbered = cut_lineage(sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                           .select("row", "id", "size", "source_size", "target", "number").withColumn("draw", F.xxhash64(F.coalesce("id", "row"))))
    placed = preceding_total(numbered.where("size > 0"), "number", F.shiftright("draw", 52), ["draw", "id", "row"], F.col("size"), "start")
    placed = placed.withColumn("blocks", F.expr(f"(source_size - 1) div {block} + 1"))

    pieces = (placed.withColumn("block", F.explode(F.sequence(block_of("start"), block_of("start + size - 1"))))
              .withColumn("from", F.greatest("start", first_word("block")))
              .withColumn("words", F.least(F.col("start") + F.col("size"), first_word("block + 1")) - F.col("from"))
              .where("words > 0").select("number", "block", "row", "size", (F.col("from") - F.col("start")).alias("word"), "words"))
    return numbered, taken.join(pieces, ["number", "block"])


def mixed_amounts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                  block_words: int = 256, most_passes: int = 3) -> DataFrame:
    """How much of each document the mix takes: the id, ``size``, ``source_size``, ``target`` and ``taken`` (all in words).

    ``target`` is the source's, ``taken`` counts repeats.  Each row is a document of its own, also without an id.
    Documents without words take part with 0.
    """
    numbered, pieces = mix_schedule(documents, F.monotonically_increasing_id(), id_column, text_column, source_column, block_words, most_passes)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return (numbered.join(taken, "row", "left")
            .select(F.col("id").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mix_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                  block_words: int = 256, most_passes: int = 3) -> DataFrame:
    """The mix as documents: the input's columns, with one row for each pass that takes a document.

    Where a pass ends inside a document, the text of that row holds the taken words only.
    """
    numbered = stored(documents.withColumn("_row", F.monotonically_increasing_id()))
    _, pieces = mix_schedule(numbered, F.col("_row"), id_column, text_column, source_column, block_words, most_passes)
    rows = (pieces.groupBy("row", "size", "pass").agg(F.min("word").alias("_first"), F.sum("words").alias("_words"))
            .select(F.col("row").alias("_row"), (F.col("_words") == F.col("size")).alias("_whole"), "_first", "_words"))
    words = F.filter(F.split(F.col(text_column), SPACES), lambda word: word != "")
    cut = F.array_join(F.slice(words, F.col("_first").cast("int") + 1, F.col("_words").cast("int")), " ")
    return (numbered.join(rows, "_row")
            .withColumn(text_column, F.when(F.col("_whole"), F.col(text_column)).otherwise(cut))
            .select(*(F.col(f"`{c}`") for c in documents.columns)))
