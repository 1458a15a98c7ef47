"""Every job as a function of ``(spark, folder)``: reads the folder's tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``drytrace.plans`` and takes DataFrames, so it can equally run on tables from
a catalog or on test data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drytrace.plans import alignment, curves, diagnostics, folders, infrared, logger, models, outputs, overview, protocols, reports, sheets
from drytrace.session import scratch_path
from drytrace.sources import catalog
from drytrace.sources.tables import Tables, load, require_machines


def labelled_recorder_readings(spark: SparkSession, folder: str) -> DataFrame:
    """In-run recorder rows with run settings and the dryness label of that setting."""
    return alignment.labelled_recorder_readings(Tables(spark, folder))


def recorder_run_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Recorder rows taken during a run, tagged with the run's settings."""
    return alignment.recorder_run_readings(Tables(spark, folder))


def interval_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Recorder readings inside any run of their machine."""
    return alignment.interval_filter(Tables(spark, folder))


def interval_tag(spark: SparkSession, folder: str) -> DataFrame:
    """In-run readings with the latest-started containing run."""
    return alignment.interval_tag(Tables(spark, folder))


def asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the latest run started at or before it."""
    return alignment.asof_join(Tables(spark, folder))


def asof_interval_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Readings before the end of their as-of run."""
    return alignment.asof_interval_filter(Tables(spark, folder))


def lookup_single_key(spark: SparkSession, folder: str) -> DataFrame:
    """Impulse machines' in-run readings labelled by t_duration."""
    return alignment.lookup_single_key(Tables(spark, folder))


def lookup_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Drum machines' in-run readings labelled by (T_drying, n_UL)."""
    return alignment.lookup_composite_key(Tables(spark, folder))


def lookup_auto_key(spark: SparkSession, folder: str) -> DataFrame:
    """All in-run readings labelled by each machine's configured key."""
    return alignment.lookup_auto_key(Tables(spark, folder))


def dryness_label_table(spark: SparkSession, folder: str) -> DataFrame:
    """One label per complete line of each machine's latest weighing sheet."""
    t = Tables(spark, folder)
    return sheets.dryness_label_table(t.weighing_sheets, t.machines)


def recorder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorder line with its position in the machine's time order."""
    return reports.recorder_ingest(Tables(spark, folder))


def recorder_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct recorder rows with their number of copies."""
    return reports.recorder_dedup(Tables(spark, folder))


def duplicate_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: repeated deliveries and times recorded by several lines."""
    return reports.duplicate_readings_report(Tables(spark, folder))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: lines that reached the store more than an hour after measuring."""
    return reports.late_arrivals_report(Tables(spark, folder))


def readings_outside_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and day: readings inside and outside runs."""
    return reports.readings_outside_runs(Tables(spark, folder))


def run_reading_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid run: readings won and channel summaries."""
    return reports.run_reading_stats(Tables(spark, folder))


def run_status_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and unified status: reading counts."""
    return reports.run_status_profile(Tables(spark, folder))


def setpoint_echo_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: recorder-echoed n_UL values that disagree with the protocol."""
    return reports.setpoint_echo_check(Tables(spark, folder))


def approx_run_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: approximate median and 90th percentile of air temperature."""
    return reports.approx_run_quantiles(Tables(spark, folder))


def approx_daily_distinct_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and day: estimated distinct reading times."""
    return reports.approx_daily_distinct_timestamps(Tables(spark, folder))


def asof_vs_interval_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """In-run readings that the as-of run test drops."""
    return reports.asof_vs_interval_mismatch(Tables(spark, folder))


def gapless_index(spark: SparkSession, folder: str) -> DataFrame:
    """In-run readings numbered 0..n-1 per machine."""
    return reports.gapless_index(Tables(spark, folder))


def stride_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Evenly spaced axis ticks of each machine's gap-free series."""
    return reports.stride_sample(Tables(spark, folder))


def protocol_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed runs in start order per machine; fails if a listed machine has no protocol."""
    t = Tables(spark, folder)
    return protocols.protocol_ingest(require_machines(t.run_protocols, t.machines, "run protocol"))


def scan_logger_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Typed logger-protocol intervals without blank lines."""
    return protocols.scan_logger_protocol(Tables(spark, folder).logger_protocols)


def run_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of overlapping runs per machine."""
    return protocols.run_overlap_pairs(Tables(spark, folder).run_protocols)


def protocol_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every protocol line with its alignment-relevant defects."""
    t = Tables(spark, folder)
    return protocols.protocol_validation(t.run_protocols, t.machines)


def scan_weighings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines of each machine's latest weighing sheet; fails if a listed machine has none."""
    t = Tables(spark, folder)
    return sheets.scan_weighings(require_machines(t.weighing_sheets, t.machines, "weighing"))


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Weighing lines with block keys and labels filled down."""
    return sheets.forward_fill_sheet(Tables(spark, folder).weighing_sheets)


def mass_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed mass differences beside the stored ones."""
    return sheets.mass_difference(Tables(spark, folder).weighing_sheets)


def dryness_block_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed weighing block means beside the stored labels."""
    return sheets.dryness_block_mean(Tables(spark, folder).weighing_sheets)


def sheet_consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: defects of the weighing sheet in use."""
    t = Tables(spark, folder)
    return sheets.sheet_consistency_report(t.weighing_sheets, t.machines)


def sheet_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of superseded sheet files against the latest file."""
    t = Tables(spark, folder)
    return sheets.sheet_version_diff(t.weighing_sheets, t.machines)


def scan_ir_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Typed infrared lines with block keys."""
    return infrared.scan_ir_sheet(Tables(spark, folder).ir_samples)


def ir_block_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed infrared block means beside the stored ones."""
    return infrared.ir_block_mean(Tables(spark, folder).ir_samples)


def logger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed logger lines with filled serials and sensor names."""
    return logger.logger_ingest(Tables(spark, folder).logger_readings)


def pivot_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per machine and logger time with a value per sensor."""
    return logger.pivot_sensors(Tables(spark, folder).logger_readings)


def logger_protocol_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Logger lines inside any logger-protocol interval."""
    t = Tables(spark, folder)
    return logger.logger_protocol_filter(t.logger_readings, t.logger_protocols)


def logger_run_table(spark: SparkSession, folder: str) -> DataFrame:
    """Wide logger table kept inside the latest-started run."""
    t = Tables(spark, folder)
    return logger.logger_run_table(t.logger_readings, t.run_protocols)


def logger_run_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and sensor: in-run temperature summaries."""
    t = Tables(spark, folder)
    return logger.logger_run_sensor_stats(t.logger_readings, t.run_protocols)


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: approximate temperature percentiles."""
    return logger.approx_sensor_quantiles(Tables(spark, folder).logger_readings)


def logger_serial_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: files, lines, time range and serial spellings."""
    return logger.logger_serial_inventory(Tables(spark, folder).logger_readings)


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and setting: runs, readings and label."""
    return overview.label_coverage(Tables(spark, folder))


def setting_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and setting: label beside infrared and air temperature."""
    return overview.setting_overview(Tables(spark, folder))


def machine_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per machine."""
    return overview.machine_overview(Tables(spark, folder))


def source_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogued file with its role and readability."""
    return catalog.source_catalog(Tables(spark, folder).file_catalog)


def recorder_logger_asof(spark: SparkSession, folder: str) -> DataFrame:
    """For each in-run reading, the latest temperature of each logger sensor at or before it."""
    t = Tables(spark, folder)
    return logger.recorder_logger_asof(alignment.interval_filter(t), t.logger_readings)


def result_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled readings written as per-machine CSV result folders and read back strictly."""
    return outputs.result_csv_roundtrip(Tables(spark, folder), scratch_path(spark, "labelled-csv"))


def machine_outputs_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every machine's recorder, logger and labelled outputs; rows stored per output."""
    return outputs.machine_outputs_refresh(Tables(spark, folder), scratch_path(spark, "outputs"))


def dryness_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Dryness of later runs predicted from their recorder channels."""
    return models.dryness_regression(Tables(spark, folder))


def sensor_fusion_dryness(spark: SparkSession, folder: str) -> DataFrame:
    """One fused dryness estimate per run from recorder, logger and infrared evidence."""
    return models.sensor_fusion_dryness(Tables(spark, folder))


def virtual_sensor_estimation(spark: SparkSession, folder: str) -> DataFrame:
    """A learned stand-in logger temperature for every recorder reading."""
    return models.virtual_sensor_estimation(Tables(spark, folder))


def logger_plot_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart table of each machine's wide logger output: gap-free x, time, values, sparse labels."""
    return outputs.logger_plot_series(Tables(spark, folder), scratch_path(spark, "logger-wide"))


def recorder_sampling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and day: sampling gaps between consecutive recorder times."""
    return reports.recorder_sampling_gaps(Tables(spark, folder))


def run_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid run: protocol length beside the span its readings cover."""
    return reports.run_coverage_check(Tables(spark, folder))


def protocol_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Runs beside the logger-protocol intervals that belong to them, and those without a partner."""
    t = Tables(spark, folder)
    return diagnostics.protocol_reconciliation(t.run_protocols, t.logger_protocols)


def run_energy_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: charge drawn by the motor, heating time and the dryness label."""
    return diagnostics.run_energy_profile(Tables(spark, folder))


def sensor_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per logger sensor and week: offset against the recorder's air temperature and its change."""
    t = Tables(spark, folder)
    return diagnostics.sensor_drift_report(t.logger_readings, t.recorder_readings)


def missing_run_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which a machine worked although its protocol notes no run."""
    return diagnostics.missing_run_candidates(Tables(spark, folder))


def synchronised_sensor_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and minute: recorder channels, logger sensors, infrared mean and dryness side by side."""
    return diagnostics.synchronised_sensor_table(Tables(spark, folder))


def clock_offset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per logger sensor and day: how many minutes its clock seems to be off the recorder's."""
    t = Tables(spark, folder)
    return curves.clock_offset_report(t.logger_readings, t.recorder_readings)


def run_repeatability_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and recorder channel: distance from the other runs with the same setting."""
    return curves.run_repeatability_report(Tables(spark, folder))


def sensor_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: how closely every two signals move together during runs."""
    return curves.sensor_correlation_matrix(Tables(spark, folder))


def folder_labelled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw machine folders to in-run readings with every recorder channel, settings and dryness."""
    return folders.folder_labelled_readings(load(spark, folder, "raw_files"), scratch_path(spark, "folder-labelled"))


def folder_sensor_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Raw logger files to the chart table of each machine's first two sensors."""
    return folders.folder_sensor_chart(load(spark, folder, "raw_files"))
