-- Per logger sensor and day: the shift in minutes at which its temperatures fit the recorder's air temperature best.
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
), shifts AS (
  SELECT unnest(range(-30, 31)) AS s
), fits AS (
  SELECT machine, sensor, CAST(own.minute AS DATE) AS day, s AS shift_min, count(*) AS pairs, corr(own, air) AS fit
  FROM own CROSS JOIN shifts JOIN air USING (machine) WHERE air.minute = own.minute + to_minutes(s)
  GROUP BY ALL HAVING count(*) >= 10 AND max(own) - min(own) >= 0.000001 AND max(air) - min(air) >= 0.000001
), marked AS (
  SELECT *, max(fit) OVER w AS best, max(fit) FILTER (shift_min = 0) OVER w AS fit_unshifted FROM fits WINDOW w AS (PARTITION BY machine, sensor, day)
)
SELECT machine, sensor, day, shift_min, pairs, fit, fit_unshifted FROM marked WHERE fit >= best - 0.000000001
QUALIFY row_number() OVER (PARTITION BY machine, sensor, day ORDER BY abs(shift_min), shift_min) = 1
