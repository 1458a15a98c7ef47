-- Logger intervals beside the run that shares the most time with them; runs and intervals without a partner too.
WITH runs AS (
  SELECT machine, source_file, line_no, strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM run_protocols WHERE s <= e
), intervals AS (
  SELECT machine, source_file, line_no, strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM logger_protocols WHERE s <= e
), pairs AS (
  SELECT i.machine, r.source_file AS run_source_file, r.line_no AS run_line_no, i.source_file AS logger_source_file, i.line_no AS logger_line_no,
         datediff('minute', r.s, i.s) AS start_shift_min, datediff('minute', r.e, i.e) AS end_shift_min,
         CASE WHEN r.s IS NOT NULL THEN datediff('minute', greatest(r.s, i.s), least(r.e, i.e)) END AS shared_min
  FROM intervals i LEFT JOIN runs r ON r.machine = i.machine AND r.s < i.e AND i.s < r.e AND greatest(r.s, i.s) < least(r.e, i.e)
  QUALIFY row_number() OVER (PARTITION BY i.source_file, i.line_no
                             ORDER BY least(r.e, i.e) - greatest(r.s, i.s) DESC, r.s, r.source_file, r.line_no) = 1
)
SELECT * FROM pairs
UNION ALL
SELECT machine, source_file, line_no, NULL, NULL, NULL, NULL, NULL FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.run_source_file = r.source_file AND p.run_line_no = r.line_no)
