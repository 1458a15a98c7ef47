"""Written outputs read back unchanged and are replaced per machine; learned estimates beat baselines."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from drytrace.plans import alignment, models, outputs
from drytrace.sources.sinks import read_wide_csv, write_wide_csv
from drytrace.sources.tables import Tables
from tests.helpers import assert_same, rows_of


def test_csv_round_trip_preserves_rows(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    back = outputs.result_csv_roundtrip(t, os.path.join(scratch, "csv"))
    src = alignment.labelled_recorder_readings(t).select(
        *[F.date_trunc("second", c).cast("timestamp_ntz").alias(c) if c in ("Timestamp", "received_at")
          else F.when(F.col(c) != "", F.col(c)).alias(c) if c in ("status", "alarm_text") else F.col(c)
          for c in alignment.labelled_recorder_readings(t).columns]
    )
    assert_same(rows_of(back), rows_of(src), "csv round trip")


def test_wide_csv_round_trip(spark, scratch):
    rows = [("m1", "2024-01-01 00:00:00", {"Sensor_1": 1.5, "Sensor_2": None}),
            ("m1", "2024-01-01 00:00:30", {"Sensor_1": None, "Sensor_2": 2.25}),
            ("m2", "2024-01-01 00:00:00", {"Sensor_9": -3.0})]
    wide = spark.createDataFrame(rows, "machine string, t string, sensor_values map<string,double>").select(
        "machine", F.col("t").cast("timestamp_ntz").alias("Time"), "sensor_values")
    path = os.path.join(scratch, "wide")
    write_wide_csv(wide, path)
    assert_same(rows_of(read_wide_csv(spark, path)), rows_of(wide), "wide csv")
    first = sorted(os.listdir(os.path.join(path, "machine=m1")))
    text = open(os.path.join(path, "machine=m1", [f for f in first if f.startswith("part-")][0])).read().splitlines()
    assert text[0] == "Time,Sensor_1,Sensor_2" and text[1] == "2024-01-01 00:00:00,1.5,"


def test_refresh_replaces_only_listed_machines(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    root = os.path.join(scratch, "outputs")
    everything = {(r[0], r[1]): r[2] for r in outputs.machine_outputs_refresh(t, root).collect()}
    machines = sorted({m for m, _ in everything})
    one = machines[:1]
    again = {(r[0], r[1]): r[2] for r in outputs.machine_outputs_refresh(t, root, machines=one).collect()}
    assert set(again) == {(one[0], o) for o in outputs.OUTPUTS}
    assert all(again[k] == everything[k] for k in again)
    stored = {(r[0], r[1]): r[2] for r in outputs.output_counts(t, root, t.machines.select("machine")).collect()}
    assert stored == everything
    labelled = alignment.labelled_recorder_readings(t).groupBy("machine").count()
    for m, n in labelled.collect():
        assert everything[(m, "labelled")] == n


def test_dryness_regression_beats_mean_baseline(spark, medium_dir):
    t = Tables(spark, medium_dir)
    pred = models.dryness_regression(t).toPandas()
    feats = models.run_features(t).join(models.run_labels(t), list(models.RUN_ID)).where(F.col("dryness").isNotNull())
    train_mean = feats.where(F.col("start_time") < F.lit(models.DEFAULT_SPLIT).cast("timestamp_ntz")).agg(
        F.avg("dryness")).first()[0]
    assert len(pred) > 0 and np.isfinite(pred.predicted).all()
    mae = np.mean(np.abs(pred.dryness - pred.predicted))
    base = np.mean(np.abs(pred.dryness - train_mean))
    assert mae <= 0.8 * base


def test_fused_dryness_is_at_least_as_good_as_the_weakest_source(spark, medium_dir):
    fused = models.sensor_fusion_dryness(Tables(spark, medium_dir)).toPandas()
    held = fused[fused.dryness.notna() & (fused.start_time >= np.datetime64("2026-01-01"))]
    assert len(held) > 0
    errs = {c: np.mean(np.abs(held.dryness - held[c])) for c in ("recorder_estimate", "ir_estimate", "fused_estimate")
            if held[c].notna().all()}
    assert errs["fused_estimate"] <= max(v for k, v in errs.items() if k != "fused_estimate")


def test_virtual_sensor_beats_constant_on_held_out_readings(spark, medium_dir):
    out = models.virtual_sensor_estimation(Tables(spark, medium_dir)).toPandas()
    assert np.isfinite(out.virtual_temp).all()
    split = np.datetime64("2026-01-01")
    seen = out[out.has_logger]
    train, held = seen[seen.Timestamp < split], seen[seen.Timestamp >= split]
    assert len(held) > 0
    mae = np.mean(np.abs(held.logger_temp - held.virtual_temp))
    base = np.mean(np.abs(held.logger_temp - train.logger_temp.mean()))
    assert mae < base


def test_ingest_tables_partitioned_by_machine(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    root = os.path.join(scratch, "ingest")
    outputs.write_ingest_tables(t, root)
    machines = {r[0] for r in t.recorder_readings.select("machine").distinct().collect()}
    assert {d.split("=", 1)[1] for d in os.listdir(os.path.join(root, "recorder")) if d.startswith("machine=")} == machines
    back = spark.read.parquet(os.path.join(root, "recorder"))
    assert back.count() == t.recorder_readings.count()
    assert back.groupBy("machine").agg(F.max("pos") + 1 == F.count(F.lit(1))).where("NOT `((max(pos) + 1) = count(1))`").count() == 0


def test_refresh_reports_lines_without_serial(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    root = os.path.join(scratch, "outputs")
    outputs.machine_outputs_refresh(t, root)
    report = spark.read.parquet(os.path.join(root, "logger_unserialled"))
    from drytrace.plans import logger as logger_plan
    want = logger_plan.logger_lines(t.logger_readings).where(F.col("sensor").isNull()).count()
    assert report.agg(F.sum("lines_without_serial")).first()[0] == want


def test_refresh_empties_outputs_of_machines_without_runs(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    root = os.path.join(scratch, "outputs")
    before = {(r[0], r[1]): r[2] for r in outputs.machine_outputs_refresh(t, root).collect()}
    gone = max(before, key=lambda key: min(before[key[0], o] for o in outputs.OUTPUTS))[0]
    assert all(before[gone, o] > 0 for o in outputs.OUTPUTS)
    fewer = t.replaced(run_protocols=t.run_protocols.where(F.col("machine") != gone))
    refreshed = {r[1]: r[2] for r in outputs.machine_outputs_refresh(fewer, root, machines=[gone]).collect()}
    assert refreshed == dict.fromkeys(outputs.OUTPUTS, 0)
    stored = {(r[0], r[1]): r[2] for r in outputs.output_counts(t, root, t.machines.select("machine")).collect()}
    assert stored == {key: 0 if key[0] == gone else n for key, n in before.items()}


def test_merge_takes_out_rows_of_changed_and_vanished_files(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    table = os.path.join(scratch, "labelled")
    outputs.merge_labelled_files(t, table, t.recorder_readings.select("source_file").distinct())
    files = [r[0] for r in outputs.read_labelled_table(t, table).select("source_file").distinct().orderBy("source_file").limit(2).collect()]
    without_times = F.when(F.col("source_file") != files[0], F.col("Timestamp"))
    now = t.replaced(recorder_readings=t.recorder_readings.where(F.col("source_file") != files[1]).withColumn("Timestamp", without_times))
    changed = outputs.changed_recorder_files(now, table, "2100-01-01 00:00:00").unionByName(spark.createDataFrame([(files[0],)], "source_file string"))
    outputs.merge_labelled_files(now, table, changed)
    expected = alignment.labelled_recorder_readings(t).where(~F.col("source_file").isin(files))
    assert_same(rows_of(outputs.read_labelled_table(t, table)), rows_of(expected), "merged")


def test_wide_csv_of_one_machine_is_written_by_several_tasks(spark, scratch):
    wide = spark.range(20_000).select(F.lit("m").alias("machine"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("Time"),
                                      F.create_map(F.lit("Sensor_1"), F.col("id") / 2).alias("sensor_values"))
    path = os.path.join(scratch, "wide")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_wide_csv(wide, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(f for f in os.listdir(os.path.join(path, "machine=m")) if f.startswith("part-"))
    texts = [open(os.path.join(path, "machine=m", f)).read().splitlines() for f in files]
    assert len(files) > 4 and all(text[0] == "Time,Sensor_1" for text in texts)
    lines = [line for text in texts for line in text[1:]]
    assert len(lines) == 20_000 and lines == sorted(lines)
    assert_same(rows_of(read_wide_csv(spark, path)), rows_of(wide), "wide csv")


def test_virtual_sensor_scores_every_reading(spark, small_dir):
    t = Tables(spark, small_dir)
    assert t.recorder_readings.where("Timestamp is null").count() > 0
    assert models.virtual_sensor_estimation(t).where("virtual_temp is not null").count() == t.recorder_readings.count()


def test_refresh_compresses_reading_files(spark, small_dir, scratch):
    root = os.path.join(scratch, "outputs")
    outputs.machine_outputs_refresh(Tables(spark, small_dir), root)
    for name in ("recorder_runs", "labelled"):
        files = [f for _, _, names in os.walk(os.path.join(root, name, "data")) for f in names if f.startswith("part-")]
        assert files and all(f.endswith(".csv.gz") for f in files)


def test_merge_finds_changed_files_without_shuffling_readings(spark, small_dir, scratch, monkeypatch):
    t = Tables(spark, small_dir)
    seen = []
    monkeypatch.setattr(outputs, "labelled_recorder_readings", lambda own, *rest: seen.append(own) or alignment.labelled_recorder_readings(own, *rest))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        outputs.merge_labelled_files(t, os.path.join(scratch, "labelled"), t.recorder_readings.select("source_file"))
        plan = seen[0].recorder_readings._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
