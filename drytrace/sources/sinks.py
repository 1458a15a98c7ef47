"""Result files: per-machine CSV folders, wide logger CSVs, and strict read-back.

Results are written as comma-separated text with a header and times as
``yyyy-MM-dd HH:mm:ss``, one folder per machine (``machine=<name>``).  Writes
use dynamic partition overwrite, so rewriting a machine replaces only that
machine's folder and leaves the others as they were.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drytrace.functions.parsing import RESULT_TIME_FORMAT


def write_machine_csv(df: DataFrame, path: str, partition: str = "machine",
                      sort_by: tuple[str, ...] = (), compression: str = "none") -> None:
    """Write ``df`` as header CSV partitioned by machine, replacing only the machines written.

    With ``sort_by`` the rows are range-partitioned and sorted on
    ``(machine, *sort_by)``, so a machine's part files, taken in name order,
    hold its rows in that order (the sort runs in parallel, not in one task).
    Compressed files favour speed over size.
    """
    if sort_by:
        keys = (partition, *sort_by)
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("compression", compression)
        .option("zlib.compress.level", "BEST_SPEED")
        .option("timestampNTZFormat", RESULT_TIME_FORMAT)
        .option("timestampFormat", RESULT_TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy(partition)
        .csv(path)
    )


def write_machine_table(df: DataFrame, path: str, partition: str = "machine") -> None:
    """Write ``df`` as a Parquet table partitioned by machine, replacing only the machines written."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def read_machine_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a per-machine CSV result back with ``schema``, failing on any malformed line.

    Quoted cells may hold line breaks.  Give ``machine`` as a string in the schema, so names of digits stay as they are.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("timestampNTZFormat", RESULT_TIME_FORMAT)
        .option("timestampFormat", RESULT_TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _csv_field(c):
    """Text of one CSV field: empty for null, quoted when it holds a comma or a quote."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    needs = s.contains(",") | s.contains('"') | s.contains("\n") | s.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)


def write_wide_csv(wide: DataFrame, path: str, values: str = "sensor_values", first: tuple[str, ...] = ("Time",),
                   last: tuple[str, ...] = ()) -> None:
    """Write a wide CSV per machine: the columns ``first``, one per key of the map ``values``, then ``last``.

    Machines differ in their keys, so headers and lines are rendered as text.  Lines are dealt out by machine and first
    column: a machine with many lines gets several files, each with the header, whose names follow the lines' order.
    """
    kinds = dict(wide.dtypes)

    def field(name: str):
        column = F.col(name)
        return _csv_field(F.date_format(column, RESULT_TIME_FORMAT) if kinds[name].startswith("timestamp") else column)

    names = F.array_sort(F.map_keys(values))
    cells = F.transform(names, lambda k: _csv_field(F.col(values)[k]))
    titles = F.concat(F.array(*map(F.lit, first)), F.transform(names, _csv_field), F.array(*map(F.lit, last)).cast("array<string>"))
    lines = wide.select(
        "machine", F.col(first[0]).alias("at"), F.array_join(titles, ",").alias("header"),
        F.array_join(F.concat(F.array(*map(field, first)), cells, F.array(*map(field, last)).cast("array<string>")), ",").alias("value"),
    )

    def with_headers(batches):
        machine, number = None, 0
        for batch in batches:
            owners, values = batch.column("machine").to_pylist(), batch.column("value").to_pylist()
            for i, owner in enumerate(owners):
                if i == 0 and number == 0 or owner != machine:
                    values[i], machine = f"{batch.column('header')[i].as_py()}\n{values[i]}", owner
            yield pa.RecordBatch.from_arrays([batch.column("machine"), pa.array(values, pa.string()), pa.array(range(number, number + len(values)), pa.int64())],
                                             ["machine", "value", "number"])
            number += len(values)

    ordered = lines.repartitionByRange("machine", "at").sortWithinPartitions("machine", "at", "value").select("machine", "header", "value")
    (
        ordered.mapInArrow(with_headers, "machine string, value string, number long")
        .sortWithinPartitions("machine", "number")
        .select("machine", "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("machine")
        .text(path)
    )


def read_wide_csv(spark: SparkSession, path: str, folders: tuple[str, ...] = ()) -> DataFrame:
    """Read wide logger CSVs back as ``machine, Time, sensor_values``; bad times or numbers fail.

    Each file's header gives the sensor names of its lines; times must be
    strict ``yyyy-MM-dd HH:mm:ss``.  ``folders`` names further columns to take from folder names.
    """
    schema = ", ".join(f"{c} string" for c in ("value", *folders, "machine"))
    raw = spark.read.schema(schema).text(path).select(
        "machine", *folders, "value", F.col("_metadata.file_path").alias("_file")
    )
    fields = F.split("value", ",")
    headers = raw.where(F.col("value").startswith("Time,") | (F.col("value") == "Time")).select(
        "_file", F.slice(fields, F.lit(2), F.size(fields)).alias("_names")
    )
    data = raw.where(~(F.col("value").startswith("Time,") | (F.col("value") == "Time")))
    joined = data.join(headers, "_file")
    vals = F.slice(fields, F.lit(2), F.size(fields))
    time_text = fields[0]
    parsed_time = F.coalesce(
        F.to_timestamp_ntz(time_text, F.lit(RESULT_TIME_FORMAT)),
        F.raise_error(F.concat(F.lit("malformed result time: "), time_text)).cast("timestamp_ntz"),
    )
    as_double = F.transform(
        vals,
        lambda v: F.when(v == "", F.lit(None).cast("double")).otherwise(
            F.coalesce(v.try_cast("double"), F.raise_error(F.concat(F.lit("malformed value: "), v)).cast("double"))
        ),
    )
    checked = F.when(
        F.size(vals) == F.size("_names"), F.map_from_arrays("_names", as_double)
    ).otherwise(F.raise_error(F.lit("wrong number of fields in result line")).cast("map<string,double>"))
    return joined.select("machine", *folders, parsed_time.alias("Time"), checked.alias("sensor_values"))
