"""CSV records of large files, read in parallel though quoted cells may hold line breaks.

Spark hands out a file in splits of whole lines, but a line can lie inside a quoted cell.  Whether it does follows from the
number of quotes before it: an odd number means inside.  So one pass counts, for each split, its quotes and the records
that would start in it in either case; sums over the earlier splits then tell every task where it stands, and the second
pass reads all splits at once.  A record that reaches over the end of its split takes the rest from the next one.

Cells with separators, quotes or line breaks are in double quotes, with inner quotes doubled.  Blank lines between
records are skipped and don't count; the header is record 1.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drytrace.session import cut_lineage, sized_broadcast

QUOTE = b'"'
ROWS_PER_BATCH = 5_000


def _lines(spark: SparkSession, paths: Sequence[str], root: str) -> DataFrame:
    """Every line as bytes, with its file (relative to ``root``) and the offset of its split."""
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    prefix = F.lit(root.rstrip("/") + "/")
    path = F.regexp_replace(decoded, "^file:/*", "/")
    return spark.read.text(list(paths)).select(
        F.when(path.startswith(prefix), path.substr(F.length(prefix) + 1, F.length(path))).otherwise(path).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
        F.col("value").cast("binary").alias("line"))


def _joined(lines: DataFrame, splits: DataFrame, how: str) -> DataFrame:
    """Lines with what is known about their split, in order again, since a join by shuffle loses it."""
    return lines.join(sized_broadcast(splits), ["source_file", "block"], how).sortWithinPartitions("source_file", "block", "at").drop("at")


def _by_split(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[dict]]]:
    """The lines of each file split, in order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: (row["source_file"], row["block"]))


def _record_lines(lines: Iterable[bytes]) -> Iterator[bytes]:
    """Lines without those that are blank and outside of quotes."""
    inside = False
    for line in lines:
        if inside or line.strip():
            inside ^= line.count(QUOTE) % 2 == 1
            yield line


def _count_splits(lines: DataFrame, separator: str, encoding: str) -> DataFrame:
    """Per split: ``quotes``, records starting in it if it begins ``outside`` or ``within`` quotes, and a file's ``names``."""

    def count(batches):
        for (file, block), own in _by_split(batches):
            quotes, starts, head, header_done = 0, [0, 0], [], block > 0
            for row in own:
                line = row["line"]
                if line.strip():
                    starts[quotes % 2] += 1
                quotes += line.count(QUOTE)
                if not header_done and (head or line.strip()):
                    head.append(line)
                    header_done = quotes % 2 == 0
            names = next(_cells(head, separator, encoding), None) if head else None
            yield pa.RecordBatch.from_pylist(
                [{"source_file": file, "block": block, "quotes": quotes, "outside": starts[0], "within": starts[1],
                  "names": names and [(name or "").strip() for name in names]}],
                pa.schema([("source_file", pa.string()), *((c, pa.int64()) for c in ("block", "quotes", "outside", "within")), ("names", pa.list_(pa.string()))]))

    return lines.mapInArrow(count, "source_file string, block long, quotes long, outside long, within long, names array<string>")


def _cells(lines: Iterable[bytes], separator: str, encoding: str) -> Iterator[list[str | None]]:
    """The cells of each record; empty ones are None."""
    csv.field_size_limit(sys.maxsize)
    for cells in csv.reader((line.decode(encoding, "replace") + "\n" for line in lines), delimiter=separator):
        yield [cell or None for cell in cells]


def _placed_splits(splits: DataFrame) -> DataFrame:
    """Per split: whether it begins inside a quoted cell, the records before it, and whether its last record goes on."""
    file = Window.partitionBy("source_file").orderBy("block")
    earlier = file.rowsBetween(Window.unboundedPreceding, -1)
    placed = splits.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    started = F.when(F.col("inside"), F.col("within")).otherwise(F.col("outside"))
    return placed.withColumn("started", started).select(
        "source_file", "block", "inside", F.coalesce(F.sum("started").over(earlier), F.lit(0)).alias("before"),
        F.first("names", ignorenulls=True).over(Window.partitionBy("source_file")).alias("names"),
        (F.lead("inside").over(file) & True).alias("goes_on"), F.lead("block").over(file).alias("next_block"))


def _record_ends(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """The lines that end a record of the split before: ``source_file, block, rest``."""

    def first_part(batches):
        for (file, block), own in _by_split(batches):
            rest = []
            for row in own:
                rest.append(row["line"])
                if row["line"].count(QUOTE) % 2:
                    break
            else:
                raise ValueError(f"{file}: a quoted cell reaches over a whole file split from byte {block} on; is a quote missing?")
            yield pa.RecordBatch.from_pydict({"source_file": [file], "block": [block], "rest": pa.array([rest], pa.list_(pa.binary()))})

    open_splits = splits.where("inside").select("source_file", "block")
    return _joined(lines, open_splits, "left_semi").mapInArrow(first_part, "source_file string, block long, rest array<binary>")


def csv_records(spark: SparkSession, paths: Sequence[str], root: str, separator: str = ",", encoding: str = "UTF-8",
                columns: Sequence[str] | None = None, others: bool = False) -> DataFrame:
    """``source_file, line_no, cells`` of every record but the headers; ``cells`` has one text per entry of ``columns``.

    A file's own header tells where its columns are; those that it lacks are null.  Without ``columns`` the cells come as
    they stand in the file.  With ``others`` a map column of that name holds all columns that weren't asked for.
    """
    if not paths:
        raise ValueError("no input files")
    lines = _lines(spark, paths, root)
    splits = cut_lineage(_placed_splits(_count_splits(lines, separator, encoding)))
    if splits.where("goes_on").isEmpty():
        splits = splits.withColumn("rest", F.lit(None).cast("array<binary>"))
    else:
        ends = cut_lineage(_record_ends(lines, splits)).withColumnRenamed("block", "next_block")
        splits = splits.join(ends, ["source_file", "next_block"], "left")
    placed = _joined(lines, splits.drop("next_block", "goes_on"), "inner")
    schema = pa.schema([("source_file", pa.string()), ("line_no", pa.int64()), ("cells", pa.list_(pa.string())), ("others", pa.map_(pa.string(), pa.string()))])

    def records(own: Iterator[dict]) -> Iterator[tuple]:
        first = next(own)
        names, number = first["names"] or [], first["before"]
        own = (row["line"] for row in chain([first], own))
        if first["inside"]:
            for line in own:
                if line.count(QUOTE) % 2:
                    break
        places = None if columns is None else [names.index(c) if c in names else -1 for c in columns]
        left = [(i, name) for i, name in enumerate(names) if name and name not in (columns or ())] if others else []
        for number, cells in enumerate(_cells(_record_lines(chain(own, first["rest"] or ())), separator, encoding), number + 1):
            if number > 1:
                width = len(cells)
                yield (first["source_file"], number, cells if places is None else [cells[i] if 0 <= i < width else None for i in places],
                       [(name, cells[i] if i < width else None) for i, name in left])

    def parse(batches):
        found = []
        for _, own in _by_split(batches):
            for record in records(own):
                found.append(record)
                if len(found) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                    found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return placed.mapInArrow(parse, "source_file string, line_no long, cells array<string>, others map<string,string>")
