-- Per machine and day: readings, distinct times, largest gap between consecutive distinct times, gaps over 60 s; a gap belongs to the day it ends on.
WITH per_time AS (
  SELECT machine, CAST(Timestamp AS DATE) AS day, Timestamp, count(*) AS n
  FROM recorder_readings WHERE Timestamp IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT *, datediff('second', lag(Timestamp) OVER (PARTITION BY machine ORDER BY Timestamp), Timestamp) AS gap
  FROM per_time
)
SELECT machine, day, CAST(sum(n) AS BIGINT) AS readings, count(*) AS distinct_times, max(gap) AS max_gap_seconds,
       count(*) FILTER (WHERE gap > 60) AS long_gaps
FROM gaps GROUP BY ALL
