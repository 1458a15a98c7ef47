-- Per machine and day: readings inside at least one run and the rest.
WITH runs AS (
  SELECT machine,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM run_protocols
), flagged AS (
  SELECT r.machine, r.Timestamp,
         EXISTS (SELECT 1 FROM runs u WHERE u.machine = r.machine AND r.Timestamp BETWEEN u.s AND u.e) AS inr
  FROM recorder_readings r
)
SELECT machine, CAST(Timestamp AS DATE) AS day, count(*) FILTER (WHERE inr) AS in_runs,
       count(*) FILTER (WHERE NOT inr) AS outside
FROM flagged GROUP BY ALL
