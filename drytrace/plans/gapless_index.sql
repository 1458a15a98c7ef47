-- In-run readings numbered 0..n-1 per machine in time order.
WITH runs AS (
  SELECT machine,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM run_protocols
), kept AS (
  SELECT r.machine, r.source_file, r.line_no, r.Timestamp
  FROM recorder_readings r
  WHERE EXISTS (SELECT 1 FROM runs u WHERE u.machine = r.machine AND r.Timestamp BETWEEN u.s AND u.e)
), numbered AS (
  SELECT machine, row_number() OVER (PARTITION BY machine ORDER BY Timestamp, source_file, line_no) - 1 AS x,
         source_file, line_no, Timestamp, count(*) OVER (PARTITION BY machine) AS n
  FROM kept
)
SELECT machine, x, source_file, line_no, Timestamp FROM numbered
