-- Per valid run: integrated motor current, heating time and the dryness label of its setting.
WITH runs AS (
  SELECT machine, source_file AS run_source_file, line_no AS run_line_no, n_UL, T_drying, t_duration,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s, strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM run_protocols WHERE s <= e
), once AS (
  SELECT DISTINCT ON (source_file, line_no) machine, Timestamp AS t, CASE WHEN NOT isnan(motor_current_a) THEN motor_current_a END AS a,
         upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'HEAT' AS heat
  FROM recorder_readings WHERE Timestamp IS NOT NULL
), times AS (
  SELECT machine, t, avg(a) AS a, coalesce(bool_or(heat), false) AS heat FROM once GROUP BY ALL
), won AS (
  SELECT x.*, r.run_source_file AS f, r.run_line_no AS l
  FROM times x LEFT JOIN runs r ON r.machine = x.machine AND x.t BETWEEN r.s AND r.e
  QUALIFY row_number() OVER (PARTITION BY x.machine, x.t ORDER BY r.s DESC NULLS LAST, f DESC, l DESC) = 1
), heating AS (
  SELECT f, l, CASE WHEN heat THEN epoch(lead(t) OVER w) - epoch(t) ELSE 0 END AS seconds, lead(f) OVER w AS nf, lead(l) OVER w AS nl
  FROM won WINDOW w AS (PARTITION BY machine ORDER BY t)
), charges AS (
  SELECT f, l, (a + lead(a) OVER w) / 2 * (epoch(lead(t) OVER w) - epoch(t)) / 3600 AS ah, lead(f) OVER w AS nf, lead(l) OVER w AS nl
  FROM won WHERE a IS NOT NULL WINDOW w AS (PARTITION BY machine ORDER BY t)
), sums AS (
  SELECT f, l, sum(ah) AS charge_ah, sum(seconds) AS heating_s
  FROM (SELECT f, l, nf, nl, ah, NULL AS seconds FROM charges UNION ALL SELECT f, l, nf, nl, NULL, seconds FROM heating)
  WHERE f = nf AND l = nl GROUP BY ALL
), lines AS (
  SELECT w.machine, w.line_no, w.n_UL, w.T_drying, TRY_CAST(NULLIF(regexp_extract(trim(w.t_duration), '^(\d+)', 1), '') AS BIGINT) AS t_key,
         CAST(replace(trim(w.m_diff_mean), ',', '.') AS DOUBLE) AS dryness, list_contains(m.setting_columns, 't_duration') AS single
  FROM weighing_sheets w JOIN machines m USING (machine)
  WHERE w.source_file = (SELECT max(source_file) FROM weighing_sheets x WHERE x.machine = w.machine) AND w.n_set IS NOT NULL
    AND NULLIF(trim(w.m_before), '') IS NOT NULL AND NULLIF(trim(w.m_after), '') IS NOT NULL
    AND NULLIF(trim(w.m_diff), '') IS NOT NULL AND NULLIF(trim(w.m_diff_mean), '') IS NOT NULL
    AND (NOT list_contains(m.setting_columns, 'n_UL') OR w.n_UL IS NOT NULL)
    AND (NOT list_contains(m.setting_columns, 'T_drying') OR w.T_drying IS NOT NULL)
    AND (NOT list_contains(m.setting_columns, 't_duration') OR NULLIF(trim(w.t_duration), '') IS NOT NULL)
), singles AS (
  SELECT machine, t_key, arg_min(dryness, line_no) AS dryness FROM lines WHERE single AND t_key IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT machine, T_drying, n_UL, arg_min(dryness, line_no) AS dryness FROM lines WHERE NOT single GROUP BY ALL
)
SELECT r.machine, r.run_source_file, r.run_line_no, r.n_UL, r.T_drying, r.t_duration, charge_ah, heating_s,
       CASE WHEN list_contains(m.setting_columns, 't_duration') THEN a.dryness ELSE b.dryness END AS dryness
FROM runs r LEFT JOIN machines m ON m.machine = r.machine
LEFT JOIN sums ON sums.f = r.run_source_file AND sums.l = r.run_line_no
LEFT JOIN singles a ON a.machine = r.machine AND a.t_key = r.t_duration
LEFT JOIN pairs b ON b.machine = r.machine AND b.T_drying = r.T_drying AND b.n_UL = r.n_UL
