-- One row per machine and logger time, a value (or null) for every sensor of the machine.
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
), times AS (SELECT DISTINCT machine, Time FROM cells)
SELECT t.machine, t.Time, MAP(list(s.sensor ORDER BY s.sensor), list(c.value ORDER BY s.sensor)) AS sensor_values
FROM times t JOIN sensors s ON s.machine = t.machine
LEFT JOIN cells c ON c.machine = t.machine AND c.Time = t.Time AND c.sensor = s.sensor
GROUP BY t.machine, t.Time
