"""Learned estimates: dryness from recorder channels, fused per-run dryness, and a virtual temperature sensor.

Features are aggregated in Spark (one row per run, or per reading), and the
models are Spark ML estimators fitted on the distributed feature table, so
nothing is collected to the driver except the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.functions.parsing import normalise_status
from drytrace.llm.stored import stored
from drytrace.operators.intervals import DEFAULT_BIN_SECONDS, containing_run
from drytrace.plans.alignment import runs_of
from drytrace.plans.infrared import ir_block_mean
from drytrace.plans.logger import logger_cells, logger_lines, sensor_dictionary, with_latest_cells
from drytrace.plans.sheets import attach_dryness
from drytrace.session import cut_lineage, sized_broadcast
from drytrace.sources.tables import RECORDER_CHANNELS, SETTING_COLUMNS, Tables

RUN_ID = ("machine", "run_source_file", "run_line_no")
DEFAULT_SPLIT = "2026-01-01 00:00:00"
STATUSES = ("RUN", "IDLE", "HEAT", "COOL", "FAULT")
# Largest gap between a reading and the logger cell that may serve as its observed temperature.
LOGGER_MATCH_SECONDS = 120


def _regressor(features: list[str], label: str, prediction: str = "prediction",
               categories: tuple[str, ...] = ()) -> Pipeline:
    """Impute missing features with training means and fit a lightly regularised linear model.

    The regression standardises its features itself, so scaling them first would only add a pass over the data.
    ``categories`` are one-hot encoded; values unseen in training get their own slot.
    """
    imputed = [f"_imp_{c}" for c in features]
    stages = [Imputer(inputCols=features, outputCols=imputed, strategy="mean")]
    encoded = []
    for c in categories:
        stages += [StringIndexer(inputCol=c, outputCol=f"_idx_{c}", handleInvalid="keep"),
                   OneHotEncoder(inputCol=f"_idx_{c}", outputCol=f"_oh_{c}", handleInvalid="keep")]
        encoded.append(f"_oh_{c}")
    stages += [
        VectorAssembler(inputCols=[*imputed, *encoded], outputCol="_features", handleInvalid="keep"),
        LinearRegression(featuresCol="_features", labelCol=label, predictionCol=prediction,
                         regParam=0.01, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages)


def run_features(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """One row per winning run: start, channel means and spreads, status shares and reading count."""
    rec = t.recorder_readings.select("machine", "Timestamp", *RECORDER_CHANNELS, "status")
    tagged = containing_run(rec, runs_of(t), bin_seconds=bin_seconds)
    status = normalise_status("status")
    aggs = [F.count(F.lit(1)).alias("readings")]
    for c in RECORDER_CHANNELS:
        aggs += [F.avg(c).alias(f"avg_{c}"), F.stddev(c).alias(f"sd_{c}")]
    aggs += [F.avg(F.when(status == s, 1.0).otherwise(0.0)).alias(f"share_{s.lower()}") for s in STATUSES]
    per_run = tagged.groupBy(
        "machine", F.col("_run.run_source_file").alias("run_source_file"),
        F.col("_run.run_line_no").alias("run_line_no"), F.col("_run.start_time").alias("start_time"),
    ).agg(*aggs)
    return per_run


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(("avg_", "sd_", "share_"))]


def run_labels(t: Tables) -> DataFrame:
    """``machine, run_source_file, run_line_no, dryness``: the label of each run's setting."""
    runs = runs_of(t).select(*RUN_ID, *SETTING_COLUMNS)
    return attach_dryness(runs, t.weighing_sheets, t.machines).select(*RUN_ID, "dryness")


def dryness_regression(t: Tables, split: str = DEFAULT_SPLIT, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Predict each later run's dryness from its recorder channels only.

    Usable runs have a label and win at least one reading; runs starting
    before ``split`` train the model, the others are predicted.  Settings,
    machine and evaluation labels are never features.
    """
    feats = run_features(t, bin_seconds)
    # One row per run, read by several fitting passes: materialise it once.
    usable = cut_lineage(feats.join(run_labels(t), list(RUN_ID)).where(F.col("dryness").isNotNull()))
    cut = F.lit(split).cast("timestamp_ntz")
    train = usable.where(F.col("start_time") < cut)
    test = usable.where(F.col("start_time") >= cut)
    model = _regressor(feature_columns(feats), "dryness", "predicted").fit(train)
    return model.transform(test).select(*RUN_ID, "dryness", F.col("predicted").cast("double").alias("predicted"))


def _logger_run_means(t: Tables, bin_seconds: int) -> DataFrame:
    """Mean in-run logger temperature per run (cells assigned to the run containing their time)."""
    cells = logger_cells(logger_lines(t.logger_readings)).where(F.col("value").isNotNull())
    tagged = containing_run(cells, runs_of(t), time="Time", bin_seconds=bin_seconds)
    return tagged.groupBy("machine", F.col("_run.run_source_file").alias("run_source_file"),
                          F.col("_run.run_line_no").alias("run_line_no")).agg(F.avg("value").alias("logger_temp"))


def _ir_setting_means(t: Tables) -> DataFrame:
    """Mean infrared temperature per machine and setting, pooled over its blocks and test runs."""
    models = sized_broadcast(t.machines.select("machine", "model"))
    blocks = ir_block_mean(t.ir_samples).join(models, "machine")
    key_speed = F.when(F.col("model") == "drum", F.col("n_UL"))
    key_heat = F.when(F.col("model") == "drum", F.col("T_dryness"))
    key_imp = F.when(F.col("model") == "impulse", F.col("t_duration_impulse"))
    return blocks.groupBy("machine", key_speed.alias("n_UL"), key_heat.alias("T_drying"), key_imp.alias("t_duration")).agg(
        (F.sum(F.col("mean_ir") * F.col("n")) / F.sum("n")).alias("ir_temp")
    )


def sensor_fusion_dryness(t: Tables, split: str = DEFAULT_SPLIT, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """One fused dryness estimate per run from recorder, logger and infrared evidence.

    Each source gets its own linear model fitted on labelled runs starting
    before ``split``; the fused estimate is the inverse-variance weighted mean
    of the available per-source estimates, the variances being each model's
    training residual variance.  Every run winning a reading gets a row,
    labelled or not.
    """
    feats = run_features(t, bin_seconds)
    runs = runs_of(t).select(*RUN_ID, *SETTING_COLUMNS)
    models = sized_broadcast(t.machines.select("machine", "model"))
    base = (
        feats.join(runs, list(RUN_ID), "left")
        .join(run_labels(t), list(RUN_ID), "left")
        .join(_logger_run_means(t, bin_seconds), list(RUN_ID), "left")
        .join(models, "machine", "left")
    )
    ir = _ir_setting_means(t)
    base = base.join(
        ir, (base["machine"] == ir["machine"]) & base["n_UL"].eqNullSafe(ir["n_UL"])
        & base["T_drying"].eqNullSafe(ir["T_drying"]) & base["t_duration"].eqNullSafe(ir["t_duration"]), "left"
    ).select(base["*"], ir["ir_temp"])
    # One row per run, reused by three fits and their scoring: materialise it once in
    # the shared checkpoint folder instead of recomputing it from the readings each time.
    base = cut_lineage(base)
    train = base.where(F.col("dryness").isNotNull() & (F.col("start_time") < F.lit(split).cast("timestamp_ntz")))
    sources = {
        "recorder_estimate": feature_columns(feats),
        "logger_estimate": ["logger_temp"],
        "ir_estimate": ["ir_temp"],
    }
    spread = train.agg(F.var_pop("dryness")).first()[0] or 0.0
    out = base
    weights = []
    for name, cols in sources.items():
        fit_rows = train
        for c in cols if name != "recorder_estimate" else []:
            fit_rows = fit_rows.where(F.col(c).isNotNull())
        model = _regressor(cols, "dryness", name).fit(fit_rows)
        # A model reproduces a few runs almost exactly, so its residuals there say nothing: the spread of all labels counts
        # as so many more residuals as the model has features.
        scored = model.transform(fit_rows).select(F.var_pop(F.col("dryness") - F.col(name)).alias("v"), F.count("*").alias("n")).first()
        var = max((float(scored["v"] or 0.0) * scored["n"] + spread * len(cols)) / (scored["n"] + len(cols)), 1e-9)
        present = F.lit(True)
        for c in cols if name != "recorder_estimate" else []:
            present = present & F.col(c).isNotNull()
        scored_out = model.transform(out)
        out = scored_out.withColumn(name, F.when(present, F.col(name))).drop(
            *[c for c in scored_out.columns if c.startswith("_")]
        )
        weights.append((name, 1.0 / var))
    num = sum(F.coalesce(F.col(n) * F.lit(w), F.lit(0.0)) for n, w in weights)
    den = sum(F.when(F.col(n).isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for n, w in weights)
    return out.select(
        *RUN_ID, "start_time", "dryness", "recorder_estimate", "logger_estimate", "ir_estimate",
        F.when(den > 0, num / den).alias("fused_estimate"),
        sum(F.col(n).isNotNull().cast("int") for n, _ in weights).alias("sources"),
    )


def virtual_sensor_estimation(t: Tables, split: str = DEFAULT_SPLIT) -> DataFrame:
    """A virtual logger temperature for every recorder reading, learned from the recorder channels.

    Training pairs are readings whose machine had a logger cell at most
    ``LOGGER_MATCH_SECONDS`` before them (mean over the machine's sensors);
    readings before ``split`` train, the model then scores every reading,
    repeated ones and those without a time included.  Features are the
    channels, the time of day and the machine (one-hot, with a shared slot for
    machines without loggers, which also get the machine's pooled infrared
    surface temperature as a level).
    """
    rec = t.recorder_readings.select("machine", "source_file", "line_no", "Timestamp", *RECORDER_CHANNELS)
    lines = logger_lines(t.logger_readings)
    # Whole seconds count, so a fraction more is near too.
    oldest = F.col("Timestamp") - F.make_dt_interval(secs=F.lit(LOGGER_MATCH_SECONDS + 1))
    near = F.filter("cells", lambda cell: cell["Time"] > oldest)
    observed = with_latest_cells(rec, lines, sensor_dictionary(lines)).withColumn("near", near)
    mean = F.aggregate("near.value", F.lit(0.0), lambda total, value: total + value) / F.size("near")
    ir = ir_block_mean(t.ir_samples).groupBy("machine").agg(
        (F.sum(F.col("mean_ir") * F.col("n")) / F.sum("n")).alias("machine_ir_temp")
    )
    rows = observed.withColumn("logger_temp", F.when(F.size("near") > 0, mean)).drop("cells", "near").join(sized_broadcast(ir), "machine", "left")
    hour = F.hour("Timestamp") + F.minute("Timestamp") / 60.0
    rows = rows.withColumn("_hour_sin", F.sin(hour * (2 * 3.141592653589793 / 24))).withColumn(
        "_hour_cos", F.cos(hour * (2 * 3.141592653589793 / 24)))
    features = [*RECORDER_CHANNELS, "machine_ir_temp", "_hour_sin", "_hour_cos"]
    # Each pipeline stage is fitted with its own pass over the data, and the model then
    # scores every reading: materialise the feature rows once instead of re-running the
    # as-of join for every pass.  From Parquet, fits read little more than the training rows.
    rows = stored(rows)
    train = rows.where(F.col("logger_temp").isNotNull() & (F.col("Timestamp") < F.lit(split).cast("timestamp_ntz")))
    model = _regressor(features, "logger_temp", "virtual_temp", categories=("machine",)).fit(train)
    return model.transform(rows).select(
        "machine", "source_file", "line_no", "Timestamp", "logger_temp",
        F.col("virtual_temp").cast("double").alias("virtual_temp"),
        F.col("logger_temp").isNotNull().alias("has_logger"),
    )
