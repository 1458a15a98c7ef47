-- Typed logger lines inside any logger-protocol interval of their machine.
WITH lp AS (
  SELECT machine,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM logger_protocols
), lines AS (
  SELECT machine, source_file, line_no,
         strptime(NULLIF(trim(Time), ''), '%d.%m.%Y %H:%M:%S') AS Time,
         CAST(replace(NULLIF(trim(Temperature_C), ''), ',', '.') AS DOUBLE) AS Temperature_C
  FROM logger_readings
)
SELECT * FROM lines l WHERE EXISTS (SELECT 1 FROM lp WHERE lp.machine = l.machine AND l.Time BETWEEN lp.s AND lp.e)
