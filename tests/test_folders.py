"""Raw machine folders to results.  All file texts are made up for the tests."""

import csv
from datetime import datetime

import pytest

from drytrace.plans.folders import folder_labelled_readings, folder_sensor_chart
from drytrace.sources.raw_files import read_machine_folders

EXTRA = [f"probe_{i}" for i in range(70)]
WIDE = ",".join(["status", *EXTRA, "Timestamp", "alarm_text"])
FILES = {
    "Drum 1/DataRecorder/a b.csv": "Timestamp,air_temp_c,n_UL\r\n2026-02-01 10:00:00,33.5,7\r\n2026-02-01 12:00:00,1,7\r\n,2,7\r\n",
    "Drum 1/DataRecorder/wide.csv": WIDE + "\n RUN," + ",".join(map(str, range(70))) + ',2026-02-01 10:05:00,"stop, ""now""\nthen wait"\n',
    "Drum 1/DataRecorder/_part.csv": "Timesta",
    "Drum 1/protocoll_series/p.csv": "end_time;start_time;n_UL;T_drying\n1.2.2026 10:30;01.02.2026 10:00;800;40\n;;;\n",
    "Drum 1/protocoll_dryness/w.csv": "n_UL;T_drying;n_set;m_before;m_after;m_diff;m_diff_mean\n800;40;1;1,0;2,5;1,5;1,25\n;;2;1;2;1;\n",
    "Drum 1/lascar/l.csv": ";Zeit;°C;Nr\n1;01.02.2026 10:01:00;20,5;0010\n2;01.02.2026 11:01:00;21,5;\n",
    "Drum 1/lascar/m.csv": "Index;Time;C;Serial\n1;01.02.2026 10:01:00;30,5;9\n2;01.02.2026 10:02:00;;\n",
    "Drum 1/lascar/n.csv": "Index;Time;C;Serial\n1;01.02.2026 10:03:00;40,5;200\n",
}


def frame(spark, files):
    return spark.createDataFrame([(p, *p.split("/")[:2], text) for p, text in files.items()], "path string, machine string, folder string, content string")


def test_folder_gives_all_channels_settings_and_labels(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode("utf-8" if "Recorder" in name else "latin-1"))
    rows = folder_labelled_readings(read_machine_folders(spark, str(tmp_path / "in")), str(tmp_path / "out")).orderBy("Timestamp").collect()
    assert [(r.source_file, r.Timestamp, r.n_UL, r.T_drying, r.t_duration, r.dryness) for r in rows] == [
        ("Drum 1/DataRecorder/a b.csv", datetime(2026, 2, 1, 10), 800, 40, None, 1.25),
        ("Drum 1/DataRecorder/wide.csv", datetime(2026, 2, 1, 10, 5), 800, 40, None, 1.25)]
    names = {"air_temp_c", "status", "alarm_text", *EXTRA}
    assert rows[0].channels == dict.fromkeys(names) | {"air_temp_c": "33.5"}
    assert rows[1].channels == {f"probe_{i}": str(i) for i in range(70)} | {
        "air_temp_c": None, "status": " RUN", "alarm_text": 'stop, "now"\nthen wait'}
    (written,) = (tmp_path / "out").glob("machine=*/part-*")
    with written.open(newline="") as lines:
        back = list(csv.DictReader(lines))
    assert [r["alarm_text"] for r in back] == ["", 'stop, "now"\nthen wait'] and back[1]["probe_69"] == "69" and back[0]["dryness"] == "1.25"


@pytest.mark.parametrize("role", ["DataRecorder", "protocoll_series", "protocoll_dryness"])
def test_missing_files_fail(spark, tmp_path, role):
    with pytest.raises(ValueError, match="lacks files"):
        folder_labelled_readings(frame(spark, {p: t for p, t in FILES.items() if role not in p or "/_" in p}), str(tmp_path / "out"))


def test_chart_shows_chosen_sensors(spark):
    files = frame(spark, FILES)
    rows = folder_sensor_chart(files).orderBy("x").collect()
    assert [(r.x, r.sensor_values, r.tick_label) for r in rows] == [
        (0, {"Sensor_9": 30.5, "Sensor_10": 20.5}, "2026-02-01 10:01"), (1, {"Sensor_9": None, "Sensor_10": None}, "2026-02-01 10:02"),
        (2, {"Sensor_9": None, "Sensor_10": None}, "2026-02-01 10:03")]
    assert [r.sensor_values for r in folder_sensor_chart(files, ["Sensor_200"]).orderBy("x").collect()] == [
        {"Sensor_200": None}, {"Sensor_200": None}, {"Sensor_200": 40.5}]
    with pytest.raises(ValueError, match="no machine"):
        folder_sensor_chart(files, ["Sensor_1"])
