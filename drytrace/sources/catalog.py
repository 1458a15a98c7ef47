"""The file catalog: which file under the machine folders plays which role.

Roles come from the role folder's name alone (compared lower-case), never
from substrings elsewhere in the path, so an archive folder such as
``DataRecorder_old`` is not mistaken for recorder input.  A file is readable
when it has a role, ends in ``.csv`` (exact case) and is not a temporary
(``_``) or hidden (``.``) file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Role of each input folder name (lower-case), as laid out under a machine folder.
FOLDER_ROLES = {
    "datarecorder": "recorder",
    "protocoll_series": "protocol",
    "protocoll_dryness": "weighings",
    "lascar": "logger",
    "lascar_protocoll": "logger_protocol",
    "ir_temp": "ir",
}
# Roles every machine must have for the alignment jobs.
REQUIRED_ROLES = ("protocol",)


def _role(folder):
    f = F.lower(folder)
    out = None
    for name, role in FOLDER_ROLES.items():
        out = F.when(f == name, F.lit(role)) if out is None else out.when(f == name, F.lit(role))
    return out


def with_roles(files: DataFrame) -> DataFrame:
    """Add ``role``, ``file_name`` and ``readable`` to rows with a ``path`` and its ``folder``."""
    df = files.withColumn("role", _role(F.col("folder"))).withColumn("file_name", F.element_at(F.split("path", "/"), -1))
    name = F.col("file_name")
    return df.withColumn("readable", F.col("role").isNotNull() & name.endswith(".csv") & ~name.startswith("_") & ~name.startswith("."))


def source_catalog(file_catalog: DataFrame) -> DataFrame:
    """Every catalogued file with its role, file name, readability and whether it is the sheet in use.

    The call fails when a machine has no readable file of a required role, or
    when a required role of a machine is fed by more than one folder.  Per-machine
    facts are partial aggregates joined back, so a machine with a huge file
    list is never gathered into one task.
    """
    df = with_roles(file_catalog.select("path", "machine", "folder", "length"))
    weigh = F.col("readable") & (F.col("role") == "weighings")
    required = [F.max(F.col("readable") & (F.col("role") == r)).alias(f"_has_{r}") for r in REQUIRED_ROLES]
    per_machine = df.groupBy("machine").agg(F.max(F.when(weigh, F.col("file_name"))).alias("_latest"), *required)
    folders = df.where(F.col("readable") & F.col("role").isin(*REQUIRED_ROLES)).groupBy("machine", "role").agg(
        F.countDistinct("folder").alias("_folders"))
    lacking = per_machine.where(" or ".join(f"not coalesce(_has_{r}, false)" for r in REQUIRED_ROLES)).select("machine").first()
    if lacking:
        raise ValueError(f"machine lacks a protocol folder: {lacking[0]}")
    ambiguous = folders.where("_folders > 1").select("machine", "role").first()
    if ambiguous:
        raise ValueError(f"ambiguous role folder for machine {ambiguous[0]}: {ambiguous[1]}")
    out = df.join(per_machine.select("machine", "_latest"), "machine", "left")
    latest = F.coalesce(weigh & (F.col("file_name") == F.col("_latest")), F.lit(False))
    return out.select("path", "machine", "role", "file_name", "length", "readable", latest.alias("latest"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows (``path, machine, folder, length, modified``) for the files under a root folder.

    Uses Spark's binary-file listing without reading file contents; paths are
    returned relative to ``root`` as ``<machine>/<folder>/<file>``.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", "length", F.col("modificationTime").alias("modified"))
    )
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.regexp_replace("path", "^file:", ""), "^" + prefix.replace(".", r"\.") , "")
    parts = F.split(rel, "/")
    return files.select(
        rel.alias("path"), parts[0].alias("machine"), parts[1].alias("folder"), "length",
        F.col("modified").cast("timestamp_ntz").alias("modified"),
    )
