-- Per winning run: readings echoing n_UL and those disagreeing with the run's n_UL.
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
)
SELECT machine, run_source_file, run_line_no, any_value(run_n_UL) AS run_n_UL, count(*) AS echoed,
       count(*) FILTER (WHERE run_n_UL IS NULL OR n_UL <> run_n_UL) AS differing
FROM tagged WHERE n_UL IS NOT NULL GROUP BY ALL
