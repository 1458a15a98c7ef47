-- Every protocol line with its alignment-relevant defects.
WITH runs AS (
  SELECT p.machine, p.source_file, p.line_no, p.n_UL, p.T_drying, p.t_duration, m.setting_columns,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM run_protocols p LEFT JOIN machines m ON m.machine = p.machine
), v AS (SELECT * FROM runs WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e)
SELECT r.machine, r.source_file, r.line_no,
       r.s IS NULL AND r.e IS NULL AS blank,
       coalesce(r.s IS NOT NULL AND r.e IS NOT NULL AND r.e < r.s, false) AS end_before_start,
       EXISTS (SELECT 1 FROM v a JOIN v b ON a.machine = b.machine AND (a.source_file, a.line_no) <> (b.source_file, b.line_no)
               AND a.s <= b.e AND b.s <= a.e
               WHERE a.source_file = r.source_file AND a.line_no = r.line_no) AS overlaps,
       EXISTS (SELECT 1 FROM v a JOIN v b ON a.machine = b.machine AND (a.source_file, a.line_no) <> (b.source_file, b.line_no)
               AND a.s >= b.s AND a.e <= b.e
               WHERE a.source_file = r.source_file AND a.line_no = r.line_no) AS nested,
       coalesce(r.s IS NOT NULL AND EXISTS (SELECT 1 FROM runs o WHERE o.machine = r.machine AND o.s = r.s
               AND (o.source_file, o.line_no) <> (r.source_file, r.line_no)), false) AS same_start,
       NOT (r.s IS NULL AND r.e IS NULL) AND (
         (coalesce(list_contains(r.setting_columns, 'n_UL'), false) AND r.n_UL IS NULL)
         OR (coalesce(list_contains(r.setting_columns, 'T_drying'), false) AND r.T_drying IS NULL)
         OR (coalesce(list_contains(r.setting_columns, 't_duration'), false) AND r.t_duration IS NULL)) AS missing_setting,
       datediff('minute', r.s, r.e) AS minutes
FROM runs r
