"""Interval and as-of joins of point readings against run intervals.

Spark plans a bare range condition (``start <= t <= end``) as a nested-loop
join.  These operators turn it into an equi-join on ``(machine, time bin)``:
each run is listed in every bin it touches, the runs of one bin are gathered
into an array, and a reading looks only at the array of its own bin.  Because
every reading lies in exactly one bin, no reading is ever multiplied, repeated
readings stay repeated, and the winner among overlapping runs is chosen with
``array_max`` over ``(start, source_file, line_no)`` without any shuffle of the
readings when the run side is small enough to broadcast.  When the run side is
too large it becomes an ordinary sort-merge join on the same keys, so hot
machines are still spread over their many time bins.

Run rows carry their identity as ``(run_source_file, run_line_no)``; that pair
breaks ties between runs with equal starts (the greater one wins).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drytrace.functions.parsing import parse_day_first, time_bin
from drytrace.session import DEFAULT_BROADCAST_ROWS, sized_broadcast

DEFAULT_BIN_SECONDS = 3600
# As-of ranges run from one start to the next and may span idle weeks, so they use
# day bins: the table then grows with days rather than hours, and a day's array
# still holds only that day's runs.
DEFAULT_ASOF_BIN_SECONDS = 86_400

# Fields of the run struct attached to readings; the first three decide the winner.
RUN_KEY_FIELDS = ("start_time", "run_source_file", "run_line_no")


def parse_intervals(protocol: DataFrame, settings: Sequence[str] = ()) -> DataFrame:
    """Typed runs from protocol lines: bounds parsed from trimmed ``d.M.yyyy H:mm`` text.

    Keeps every line (blank ones get null bounds) with its identity renamed to
    ``run_source_file``/``run_line_no``; unreadable bound text fails the job.
    """
    return protocol.select(
        "machine",
        F.col("source_file").alias("run_source_file"),
        F.col("line_no").alias("run_line_no"),
        parse_day_first("start_time").alias("start_time"),
        parse_day_first("end_time").alias("end_time"),
        *settings,
    )


def valid_intervals(runs: DataFrame) -> DataFrame:
    """Runs with both bounds and ``start <= end``; the others contain nothing."""
    return runs.where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("start_time") <= F.col("end_time"))
    )


def _run_struct(payload: Sequence[str], extra: Sequence[Column] = ()) -> Column:
    return F.struct(
        F.col("start_time"), F.col("run_source_file"), F.col("run_line_no"), F.col("end_time"),
        *[F.col(c) for c in payload], *extra,
    )


def _bins(runs: DataFrame, by: Sequence[str], first: Column, last: Column, entry: Column,
          bin_seconds: int, max_broadcast_rows: int) -> DataFrame:
    """One row per ``(by, bin)`` with the array of run entries touching that bin."""
    exploded = runs.select(
        *by,
        F.explode(F.sequence(time_bin(first, bin_seconds), time_bin(last, bin_seconds))).alias("_bin"),
        entry.alias("_entry"),
    )
    grouped = exploded.groupBy(*by, "_bin").agg(F.collect_list("_entry").alias("_runs"))
    return sized_broadcast(grouped, max_broadcast_rows)


def containing_run(readings: DataFrame, runs: DataFrame, time: str = "Timestamp",
                   by: Sequence[str] = ("machine",), payload: Sequence[str] = (),
                   matched_only: bool = True, count_covering: bool = False,
                   bin_seconds: int = DEFAULT_BIN_SECONDS,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach ``_run``: the latest-started run of the same ``by`` key containing ``time``.

    A reading is inside a run when ``start <= time <= end`` (both inclusive);
    null times and runs without valid bounds never match.  Ties on the start go
    to the greater ``(run_source_file, run_line_no)``.  ``_run`` is a struct of
    ``start_time, run_source_file, run_line_no, end_time`` and ``payload``.
    With ``matched_only`` readings in no run are dropped, otherwise kept with a
    null ``_run``.  ``count_covering`` adds ``_covering``, the number of runs
    containing the reading.
    """
    valid = valid_intervals(runs)
    bins = _bins(valid, by, F.col("start_time"), F.col("end_time"), _run_struct(payload),
                 bin_seconds, max_broadcast_rows)
    t = F.col(time)
    if matched_only:
        # A null time matches no run; filtering first lets the scan skip those rows.
        readings = readings.where(t.isNotNull())
    joined = readings.withColumn("_bin", time_bin(t, bin_seconds)).join(
        bins, [*by, "_bin"], "inner" if matched_only else "left"
    )
    hits = F.filter("_runs", lambda r: (r["start_time"] <= t) & (t <= r["end_time"]))
    out = joined.withColumn("_run", F.array_max(hits))
    if count_covering:
        out = out.withColumn("_covering", F.coalesce(F.size(hits), F.lit(0)).cast("long"))
    if matched_only:
        out = out.where(F.col("_run").isNotNull())
    return out.drop("_bin", "_runs")


def asof_ranges(runs: DataFrame, by: Sequence[str] = ("machine",)) -> DataFrame:
    """Runs with a non-null start and ``_next``: the start of the next run in as-of order.

    A run is the as-of run of the half-open range ``[start, _next)``; the last
    run of a key is open-ended (``_next`` null).  Runs sharing a start and
    losing the tie get an empty range and are dropped.  The end bound plays no
    part, so a run with a null or earlier end still hides older runs.
    """
    started = runs.where(F.col("start_time").isNotNull())
    w = Window.partitionBy(*by).orderBy("start_time", "run_source_file", "run_line_no")
    ranged = started.withColumn("_next", F.lead("start_time").over(w))
    return ranged.where(F.col("_next").isNull() | (F.col("_next") > F.col("start_time")))


def asof_run(readings: DataFrame, runs: DataFrame, time: str = "Timestamp",
             by: Sequence[str] = ("machine",), payload: Sequence[str] = (),
             bin_seconds: int = DEFAULT_ASOF_BIN_SECONDS,
             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Backward as-of left join: attach ``_run``, the run with the greatest start <= ``time``.

    Every reading is kept, once; ``_run`` is null when no run started at or
    before it or its time is null.  Exact equal starts match; there is no
    tolerance.  Readings after a key's last start are looked up in the bin of
    that last start, so the open-ended last range needs no unbounded explode.
    """
    ranges = asof_ranges(runs, by)
    last = sized_broadcast(
        ranges.groupBy(*by).agg(F.max(time_bin(F.col("start_time"), bin_seconds)).alias("_last_bin")),
        max_broadcast_rows,
    )
    first = F.col("start_time")
    upto = F.coalesce(F.col("_next"), F.col("start_time"))
    bins = _bins(ranges, by, first, upto, _run_struct(payload, [F.col("_next")]), bin_seconds, max_broadcast_rows)
    t = F.col(time)
    keyed = readings.join(last, list(by), "left").withColumn(
        "_bin", F.least(time_bin(t, bin_seconds), F.col("_last_bin"))
    )
    joined = keyed.join(bins, [*by, "_bin"], "left")
    hit = F.filter(
        "_runs", lambda r: (r["start_time"] <= t) & (r["_next"].isNull() | (t < r["_next"]))
    )
    return joined.withColumn("_run", F.array_max(hit)).drop("_bin", "_runs", "_last_bin")


def asof_end_filter(readings: DataFrame, runs: DataFrame, time: str = "Timestamp",
                    by: Sequence[str] = ("machine",), bin_seconds: int = DEFAULT_BIN_SECONDS,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                    attach: bool = False) -> DataFrame:
    """Keep readings that lie at or before the end of their as-of run.

    The as-of run is chosen as in ``asof_run``; a reading survives when that
    run's end is not null and ``time <= end``.  Each run therefore owns the
    bounded range ``[start, min(end, next start))``, which bins like an
    ordinary interval; readings are never multiplied.  With ``attach`` the
    surviving rows carry ``_run`` (start, identity, end).
    """
    ranges = asof_ranges(runs, by).where(
        F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))
    )
    bins = _bins(ranges, by, F.col("start_time"), F.col("end_time"), _run_struct((), [F.col("_next")]),
                 bin_seconds, max_broadcast_rows)
    t = F.col(time)
    joined = readings.where(t.isNotNull()).withColumn("_bin", time_bin(t, bin_seconds)).join(bins, [*by, "_bin"], "inner")
    hit = F.filter(
        "_runs",
        lambda r: (r["start_time"] <= t) & (t <= r["end_time"]) & (r["_next"].isNull() | (t < r["_next"])),
    )
    out = joined.withColumn("_run", F.array_max(hit)).where(F.col("_run").isNotNull())
    out = out.drop("_bin", "_runs")
    return out if attach else out.drop("_run")


def overlapping_pairs(runs: DataFrame, by: Sequence[str] = ("machine",),
                      bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Pairs of valid runs of one key sharing at least one instant (touching bounds count).

    Runs meet only inside the bins they both touch, and each pair is emitted
    once: in the bin where their overlap begins.  Only overlapping pairs are
    produced, never all pairs of a machine.
    """
    valid = valid_intervals(runs)
    exploded = valid.select(
        *by, "run_source_file", "run_line_no", "start_time", "end_time",
        F.explode(F.sequence(time_bin("start_time", bin_seconds), time_bin("end_time", bin_seconds))).alias("_bin"),
    )
    a = exploded.alias("a")
    b = exploded.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in by] + [
        F.col("a._bin") == F.col("b._bin"),
        F.struct("a.start_time", "a.run_source_file", "a.run_line_no")
        < F.struct("b.start_time", "b.run_source_file", "b.run_line_no"),
        F.col("a.start_time") <= F.col("b.end_time"),
        F.col("b.start_time") <= F.col("a.end_time"),
        F.col("a._bin") == time_bin(F.greatest("a.start_time", "b.start_time"), bin_seconds),
    ]
    pairs = a.join(b, cond, "inner")
    return pairs.select(
        *[F.col(f"a.{k}").alias(k) for k in by],
        F.col("a.run_source_file").alias("a_source_file"),
        F.col("a.run_line_no").alias("a_line_no"),
        F.col("b.run_source_file").alias("b_source_file"),
        F.col("b.run_line_no").alias("b_line_no"),
        F.greatest("a.start_time", "b.start_time").alias("overlap_start"),
        F.least("a.end_time", "b.end_time").alias("overlap_end"),
        (
            ((F.col("a.start_time") <= F.col("b.start_time")) & (F.col("b.end_time") <= F.col("a.end_time")))
            | ((F.col("b.start_time") <= F.col("a.start_time")) & (F.col("a.end_time") <= F.col("b.end_time")))
        ).alias("nested"),
    )
