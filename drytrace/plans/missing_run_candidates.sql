-- Stretches of at least two minutes in which a machine worked outside of any run.
WITH runs AS (
  SELECT machine, strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s, strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM run_protocols
), times AS (
  SELECT machine, Timestamp AS t, coalesce(bool_or(upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('RUN', 'HEAT', 'COOL')), false) AS works
  FROM recorder_readings WHERE Timestamp IS NOT NULL GROUP BY ALL
), free AS (
  SELECT machine, t, works AND NOT EXISTS (SELECT 1 FROM runs r WHERE r.machine = x.machine AND x.t BETWEEN r.s AND r.e) AS free FROM times x
), begun AS (
  SELECT *, free AND NOT coalesce(lag(free) OVER w AND t - lag(t) OVER w <= INTERVAL 5 MINUTE, false) AS begins
  FROM free WINDOW w AS (PARTITION BY machine ORDER BY t)
), numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY machine ORDER BY t) AS n FROM begun
)
SELECT machine, min(t) AS start_time, max(t) AS end_time, count(*) AS readings
FROM numbered WHERE free GROUP BY machine, n HAVING max(t) - min(t) >= INTERVAL 2 MINUTE
