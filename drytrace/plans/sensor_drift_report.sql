-- Per logger sensor and week: mean offset against the recorder's air temperature by minute, and its change since the first week.
WITH filled AS (
  SELECT machine, source_file, line_no, strptime(trim(Time), '%d.%m.%Y %H:%M:%S') AS t,
         CAST(replace(NULLIF(trim(Temperature_C), ''), ',', '.') AS DOUBLE) AS v,
         last_value(Serial_Number IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY line_no) AS serial
  FROM logger_readings
), cells AS (
  SELECT machine, t, 'Sensor_' || TRY_CAST(trim(serial) AS BIGINT) AS sensor, arg_min(struct_pack(v := v), (source_file, line_no)).v AS v
  FROM filled WHERE serial IS NOT NULL GROUP BY ALL
), own AS (
  SELECT machine, sensor, date_trunc('minute', t) AS minute, avg(v) AS own FROM cells WHERE v IS NOT NULL GROUP BY ALL
), once AS (
  SELECT DISTINCT ON (source_file, line_no) machine, Timestamp AS t, air_temp_c FROM recorder_readings WHERE Timestamp IS NOT NULL
), air AS (
  SELECT machine, date_trunc('minute', t) AS minute, avg(air_temp_c) AS air FROM once WHERE air_temp_c IS NOT NULL AND NOT isnan(air_temp_c) GROUP BY ALL
), weeks AS (
  SELECT machine, sensor, CAST(date_trunc('week', minute) AS DATE) AS week, count(*) AS minutes, avg(own - air) AS offset_c
  FROM own JOIN air USING (machine, minute) GROUP BY ALL
)
SELECT *, offset_c - first_value(offset_c) OVER (PARTITION BY machine, sensor ORDER BY week) AS drift_c, abs(drift_c) > 1 AS drifting FROM weeks
