-- Per valid run: readings it wins and channel summaries.
WITH runs AS (
  SELECT machine, source_file AS run_source_file, line_no AS run_line_no,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time,
         n_UL AS run_n_UL, T_drying, t_duration
  FROM run_protocols
), rec AS (
  SELECT *, row_number() OVER () AS rid FROM recorder_readings
), tagged AS (
  SELECT r.*, u.run_source_file, u.run_line_no, u.start_time, u.end_time, u.run_n_UL
  FROM rec r JOIN runs u ON u.machine = r.machine AND r.Timestamp BETWEEN u.start_time AND u.end_time
  QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY u.start_time DESC, u.run_source_file DESC, u.run_line_no DESC) = 1
), stats AS (
  SELECT machine, run_source_file, run_line_no, count(*) AS readings,
         avg(air_temp_c) AS avg_air_temp_c, min(air_temp_c) AS min_air_temp_c, max(air_temp_c) AS max_air_temp_c,
         avg(drum_speed_rpm) AS avg_drum_speed_rpm, avg(humidity_pct) AS avg_humidity_pct,
         avg(motor_current_a) AS avg_motor_current_a
  FROM tagged GROUP BY ALL
)
SELECT u.machine, u.run_source_file, u.run_line_no, u.start_time, u.end_time, coalesce(s.readings, 0) AS readings,
       s.avg_air_temp_c, s.min_air_temp_c, s.max_air_temp_c, s.avg_drum_speed_rpm, s.avg_humidity_pct,
       s.avg_motor_current_a
FROM runs u LEFT JOIN stats s USING (machine, run_source_file, run_line_no)
WHERE u.start_time IS NOT NULL AND u.end_time IS NOT NULL AND u.start_time <= u.end_time
