-- Chart table of each machine's in-run wide logger rows: gap-free x and sparse minute labels.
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
), kept AS (SELECT * FROM asof_run WHERE end_time IS NOT NULL AND Time <= end_time), wide AS (
SELECT t.machine, t.Time, MAP(list(s.sensor ORDER BY s.sensor), list(c.value ORDER BY s.sensor)) AS sensor_values
FROM kept t JOIN sensors s ON s.machine = t.machine
LEFT JOIN cells c ON c.machine = t.machine AND c.Time = t.Time AND c.sensor = s.sensor
GROUP BY t.machine, t.Time
), numbered AS (
  SELECT machine, row_number() OVER (PARTITION BY machine ORDER BY Time) - 1 AS x, Time, sensor_values,
         count(*) OVER (PARTITION BY machine) AS n
  FROM wide
)
SELECT machine, x, Time, sensor_values,
       CASE WHEN x % greatest(n // 10, 1) = 0 THEN strftime(Time, '%Y-%m-%d %H:%M') END AS tick_label
FROM numbered
