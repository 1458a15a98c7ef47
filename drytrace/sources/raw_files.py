"""Machine folders as delivered: whole CSV texts to table rows, with every column that a file has.

The input has one row per file: ``path, machine, folder, content``.  Records and cells are found with two patterns
that respect double quotes, so a quoted cell may hold separators, doubled quotes and line breaks.  Empty lines are
skipped; the header is line 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drytrace.sources.catalog import with_roles
from drytrace.sources.csv_scans import LAB_ENCODING, LOGGER_POSITIONS, ROLE_COLUMNS

RECORD = r'((?:[^"\n]++|"[^"]*+")++)'


def read_machine_folders(spark: SparkSession, root: str) -> DataFrame:
    """The files under ``<root>/<machine>/<folder>/`` with their whole texts."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(root)
    parts = F.split("path", "/")
    named = with_roles(files.select("path", "content", F.element_at(parts, -3).alias("machine"), F.element_at(parts, -2).alias("folder")))
    text = F.when(F.col("role") == "recorder", F.decode("content", "UTF-8")).otherwise(F.decode("content", LAB_ENCODING))
    return named.select(F.concat_ws("/", "machine", "folder", "file_name").alias("path"), "machine", "folder", text.alias("content"))


def require_roles(files: DataFrame, roles: Sequence[str], having: str | None = None) -> None:
    """Fail when a machine lacks readable files of one of the roles; with ``having`` only machines with that role count."""
    readable = F.when(F.col("readable"), F.col("role"))
    held = with_roles(files).groupBy("machine").agg(F.collect_set(readable).alias("held"))
    if having:
        held = held.where(F.array_contains("held", having))
    lacking = held.select("machine", F.array_except(F.array(*map(F.lit, roles)), "held").alias("missing")).where(F.size("missing") > 0).first()
    if lacking:
        raise ValueError(f"machine {lacking.machine} lacks files: {', '.join(lacking.missing)}")


def _cells(record: Column, separator: str) -> Column:
    """The record's cells without their quotes; empty cells are null."""
    one = f'{separator}((?:[^"{separator}]++|"[^"]*+")*+)'
    found = F.regexp_extract_all(F.concat(F.lit(separator), record), F.lit(one), F.lit(1))

    def bare(cell: Column) -> Column:
        inner = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        text = F.when(cell.startswith('"'), inner).otherwise(cell)
        return F.when(text != "", text)

    return F.transform(found, bare)


def file_lines(files: DataFrame, role: str, separator: str = ";") -> DataFrame:
    """``machine, source_file, line_no, names, cells`` of every data line in the readable files of a role."""
    chosen = with_roles(files).where(F.col("readable") & (F.col("role") == role))
    records = chosen.select("machine", F.col("path").alias("source_file"), F.regexp_extract_all("content", F.lit(RECORD), F.lit(1)).alias("records"))
    ended = F.transform("records", lambda r: F.when(r.endswith("\r"), r.substr(F.lit(1), F.length(r) - 1)).otherwise(r))
    records = records.select("machine", "source_file", F.filter(ended, lambda r: r != "").alias("records"))
    # The header gets a select of its own: beside the explode every line would carry the whole file along.
    headed = records.select("machine", "source_file", _cells(F.get("records", F.lit(0)), separator).alias("names"),
                            F.slice("records", F.lit(2), F.greatest(F.size("records"), F.lit(1))).alias("records"))
    lines = headed.select("machine", "source_file", "names", F.posexplode("records").alias("at", "record"))
    return lines.select("machine", "source_file", (F.col("at") + 2).cast("long").alias("line_no"), "names",
                        _cells(F.col("record"), separator).alias("cells"))


def file_table(files: DataFrame, role: str) -> DataFrame:
    """The lines of a role's files in the shape of its stored table; columns that a file lacks are null."""
    lines = file_lines(files, role)
    if role == "logger":
        columns = [F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(LOGGER_POSITIONS)]
        return lines.select("machine", "source_file", "line_no", *columns).withColumn("Index", F.trim("Index").cast("long"))

    def named(name: str, kind: str) -> Column:
        text = F.get("cells", F.array_position("names", name).cast("int") - 1)
        return (text if kind == "string" else F.trim(text).cast(kind)).alias(name)

    return lines.select("machine", "source_file", "line_no", *[named(n, k) for n, k in ROLE_COLUMNS[role].items()])
