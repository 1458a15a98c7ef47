-- Recorder readings inside at least one valid run of their machine, each kept once.
WITH runs AS (
  SELECT machine,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM run_protocols
)
SELECT r.machine, r.source_file, r.line_no, r.Timestamp
FROM recorder_readings r
WHERE EXISTS (SELECT 1 FROM runs u WHERE u.machine = r.machine AND r.Timestamp BETWEEN u.s AND u.e)
