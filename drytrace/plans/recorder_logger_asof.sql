-- For each in-run reading and each logger sensor of its machine, the latest non-null cell at or before it.
WITH runs AS (
  SELECT machine,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM run_protocols
), readings AS (
  SELECT r.machine, r.source_file, r.line_no, r.Timestamp
  FROM recorder_readings r
  WHERE EXISTS (SELECT 1 FROM runs u WHERE u.machine = r.machine AND r.Timestamp BETWEEN u.s AND u.e)
), lines AS (
  SELECT machine, source_file, line_no,
         strptime(NULLIF(trim(Time), ''), '%d.%m.%Y %H:%M:%S') AS Time,
         CAST(replace(NULLIF(trim(Temperature_C), ''), ',', '.') AS DOUBLE) AS Temperature_C,
         'Sensor_' || CAST(TRY_CAST(trim(last_value(Serial_Number IGNORE NULLS) OVER (PARTITION BY source_file
             ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS BIGINT) AS VARCHAR) AS sensor
  FROM logger_readings
), cells AS (
  SELECT * FROM (
    SELECT machine, Time, sensor, list(Temperature_C ORDER BY source_file, line_no)[1] AS value
    FROM lines WHERE sensor IS NOT NULL AND Time IS NOT NULL GROUP BY ALL
  ) WHERE value IS NOT NULL
), sensors AS (
  SELECT DISTINCT machine, sensor FROM lines WHERE sensor IS NOT NULL
), expanded AS (
  SELECT r.*, s.sensor FROM readings r JOIN sensors s ON s.machine = r.machine
)
SELECT x.machine, x.source_file, x.line_no, x.Timestamp, x.sensor, c.Time AS logger_time, c.value AS temperature
FROM expanded x ASOF LEFT JOIN cells c ON c.machine = x.machine AND c.sensor = x.sensor AND c.Time <= x.Timestamp
