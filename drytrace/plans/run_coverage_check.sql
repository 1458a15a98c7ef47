-- Per valid run: readings it wins, their first and last time, protocol minutes and covered share.
WITH runs AS (
  SELECT machine, source_file AS run_source_file, line_no AS run_line_no,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time
  FROM run_protocols
), rec AS (
  SELECT machine, Timestamp, row_number() OVER () AS rid FROM recorder_readings
), tagged AS (
  SELECT r.Timestamp, u.machine, u.run_source_file, u.run_line_no
  FROM rec r JOIN runs u ON u.machine = r.machine AND r.Timestamp BETWEEN u.start_time AND u.end_time
  QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY u.start_time DESC, u.run_source_file DESC, u.run_line_no DESC) = 1
), spans AS (
  SELECT machine, run_source_file, run_line_no, count(*) AS readings, min(Timestamp) AS first_reading,
         max(Timestamp) AS last_reading
  FROM tagged GROUP BY ALL
)
SELECT u.machine, u.run_source_file, u.run_line_no, u.start_time, u.end_time, coalesce(s.readings, 0) AS readings,
       s.first_reading, s.last_reading, datediff('second', u.start_time, u.end_time) // 60 AS protocol_minutes,
       CASE WHEN datediff('second', u.start_time, u.end_time) > 0
            THEN datediff('second', s.first_reading, s.last_reading) / datediff('second', u.start_time, u.end_time) END AS covered_share
FROM runs u LEFT JOIN spans s USING (machine, run_source_file, run_line_no)
WHERE u.start_time IS NOT NULL AND u.end_time IS NOT NULL AND u.start_time <= u.end_time
