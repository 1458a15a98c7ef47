-- Rows stored per machine and output after rebuilding every machine's outputs.
SELECT m.machine, o.output, coalesce(c.n, 0) AS "rows"
FROM machines m CROSS JOIN (VALUES ('recorder_runs'), ('logger_runs'), ('labelled')) AS o(output)
LEFT JOIN (
  SELECT machine, 'recorder_runs' AS output, count(*) AS n FROM (
WITH runs AS (
  SELECT machine, source_file AS run_source_file, line_no AS run_line_no,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time,
         n_UL, T_drying, t_duration
  FROM run_protocols
), rec AS (
  SELECT *, row_number() OVER () AS rid FROM recorder_readings
)
SELECT r.machine, r.source_file, r.line_no, r.Timestamp, r.received_at, r.drum_speed_rpm, r.air_temp_c,
       r.humidity_pct, r.motor_current_a, r.status, r.alarm_text, u.n_UL, u.T_drying, u.t_duration
FROM rec r JOIN runs u ON u.machine = r.machine AND r.Timestamp BETWEEN u.start_time AND u.end_time
QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY u.start_time DESC, u.run_source_file DESC, u.run_line_no DESC) = 1
  ) GROUP BY machine
  UNION ALL
  SELECT machine, 'labelled' AS output, count(*) AS n FROM (
WITH runs AS (
  SELECT machine, source_file AS run_source_file, line_no AS run_line_no,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time,
         n_UL, T_drying, t_duration
  FROM run_protocols
), rec AS (
  SELECT *, row_number() OVER () AS rid FROM recorder_readings
), tagged AS (
  SELECT r.machine, r.source_file, r.line_no, r.Timestamp, r.received_at, r.drum_speed_rpm, r.air_temp_c,
         r.humidity_pct, r.motor_current_a, r.status, r.alarm_text, u.n_UL, u.T_drying, u.t_duration
  FROM rec r JOIN runs u ON u.machine = r.machine AND r.Timestamp BETWEEN u.start_time AND u.end_time
  QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY u.start_time DESC, u.run_source_file DESC, u.run_line_no DESC) = 1
), latest AS (
  SELECT w.* FROM weighing_sheets w
  WHERE w.source_file = (SELECT max(source_file) FROM weighing_sheets x WHERE x.machine = w.machine)
), lines AS (
  SELECT l.machine, l.line_no, l.n_UL, l.T_drying,
         TRY_CAST(NULLIF(regexp_extract(trim(l.t_duration), '^(\d+)', 1), '') AS BIGINT) AS t_key,
         CAST(replace(trim(l.m_diff_mean), ',', '.') AS DOUBLE) AS dryness,
         list_contains(m.setting_columns, 't_duration') AS single,
         list_contains(m.setting_columns, 'n_UL') AND list_contains(m.setting_columns, 'T_drying') AS pair
  FROM latest l JOIN machines m ON m.machine = l.machine
  WHERE l.n_set IS NOT NULL
    AND NULLIF(trim(l.m_before), '') IS NOT NULL AND NULLIF(trim(l.m_after), '') IS NOT NULL
    AND NULLIF(trim(l.m_diff), '') IS NOT NULL AND NULLIF(trim(l.m_diff_mean), '') IS NOT NULL
    AND (NOT list_contains(m.setting_columns, 'n_UL') OR l.n_UL IS NOT NULL)
    AND (NOT list_contains(m.setting_columns, 'T_drying') OR l.T_drying IS NOT NULL)
    AND (NOT list_contains(m.setting_columns, 't_duration') OR NULLIF(trim(l.t_duration), '') IS NOT NULL)
), single_labels AS (
  SELECT machine, t_key, arg_min(dryness, line_no) AS dryness FROM lines WHERE single AND t_key IS NOT NULL GROUP BY ALL
), pair_labels AS (
  SELECT machine, T_drying, n_UL, arg_min(dryness, line_no) AS dryness FROM lines
  WHERE NOT single AND pair GROUP BY ALL
)
SELECT t.*,
       CASE WHEN list_contains(m.setting_columns, 't_duration') THEN s.dryness
            WHEN list_contains(m.setting_columns, 'n_UL') AND list_contains(m.setting_columns, 'T_drying') THEN p.dryness
       END AS dryness
FROM tagged t
LEFT JOIN machines m ON m.machine = t.machine
LEFT JOIN single_labels s ON s.machine = t.machine AND s.t_key = t.t_duration
LEFT JOIN pair_labels p ON p.machine = t.machine AND p.T_drying = t.T_drying AND p.n_UL = t.n_UL
  ) GROUP BY machine
  UNION ALL
  SELECT machine, 'logger_runs' AS output, count(*) AS n FROM (
WITH lines AS (
  SELECT machine, source_file, line_no,
         strptime(NULLIF(trim(Time), ''), '%d.%m.%Y %H:%M:%S') AS Time,
         CAST(replace(NULLIF(trim(Temperature_C), ''), ',', '.') AS DOUBLE) AS Temperature_C,
         Serial_Number AS raw_serial,
         last_value(Serial_Number IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Serial_Number
  FROM logger_readings
), named AS (
  SELECT *, 'Sensor_' || CAST(TRY_CAST(trim(Serial_Number) AS BIGINT) AS VARCHAR) AS sensor FROM lines
), cells AS (
  SELECT machine, Time, sensor, list(Temperature_C ORDER BY source_file, line_no)[1] AS value
  FROM named WHERE sensor IS NOT NULL AND Time IS NOT NULL GROUP BY ALL
), sensors AS (
  SELECT DISTINCT machine, sensor FROM named WHERE sensor IS NOT NULL
), runs AS (
  SELECT machine, source_file AS run_source_file, line_no AS run_line_no,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time
  FROM run_protocols
), times AS (SELECT DISTINCT machine, Time FROM cells), asof_run AS (
  SELECT t.machine, t.Time, u.run_source_file, u.run_line_no, u.end_time
  FROM times t JOIN runs u ON u.machine = t.machine AND u.start_time <= t.Time
  QUALIFY row_number() OVER (PARTITION BY t.machine, t.Time ORDER BY u.start_time DESC, u.run_source_file DESC, u.run_line_no DESC) = 1
), kept AS (SELECT * FROM asof_run WHERE end_time IS NOT NULL AND Time <= end_time)
SELECT t.machine, t.Time, MAP(list(s.sensor ORDER BY s.sensor), list(c.value ORDER BY s.sensor)) AS sensor_values
FROM kept t JOIN sensors s ON s.machine = t.machine
LEFT JOIN cells c ON c.machine = t.machine AND c.Time = t.Time AND c.sensor = s.sensor
GROUP BY t.machine, t.Time
  ) GROUP BY machine
) c ON c.machine = m.machine AND c.output = o.output
