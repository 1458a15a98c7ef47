-- Typed logger lines with filled serials and sensor names.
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
)
SELECT machine, source_file, line_no, Time, Temperature_C, Serial_Number, sensor FROM named
