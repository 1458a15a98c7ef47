-- Per machine: rows, distinct rows, extra copies, files, times shared by several distinct rows.
WITH d AS (
  SELECT machine, source_file, line_no, Timestamp, received_at, drum_speed_rpm, air_temp_c, humidity_pct,
         motor_current_a, status, alarm_text, n_UL, count(*) AS c
  FROM recorder_readings GROUP BY ALL
), rt AS (
  SELECT machine, count(*) AS repeated FROM (
    SELECT machine, Timestamp FROM d WHERE Timestamp IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
  ) GROUP BY machine
)
SELECT d.machine, CAST(sum(c) AS BIGINT) AS "rows", count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_copies, count(DISTINCT source_file) AS files,
       coalesce(max(rt.repeated), 0) AS repeated_timestamps
FROM d LEFT JOIN rt ON rt.machine = d.machine GROUP BY d.machine
