-- Per machine and setting of its valid runs: runs, labelled readings and the label.
WITH runs AS (
  SELECT machine, source_file AS run_source_file, line_no AS run_line_no,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time,
         n_UL, T_drying, t_duration
  FROM run_protocols
), rec AS (
  SELECT machine, source_file, line_no, Timestamp, air_temp_c, row_number() OVER () AS rid FROM recorder_readings
), tagged AS (
  SELECT r.machine, r.source_file, r.line_no, r.Timestamp, r.air_temp_c, u.n_UL, u.T_drying, u.t_duration
  FROM rec r JOIN runs u ON u.machine = r.machine AND r.Timestamp BETWEEN u.start_time AND u.end_time
  QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY u.start_time DESC, u.run_source_file DESC, u.run_line_no DESC) = 1
), latest AS (
  SELECT w.* FROM weighing_sheets w
  WHERE w.source_file = (SELECT max(source_file) FROM weighing_sheets x WHERE x.machine = w.machine)
), lines AS (
  SELECT l.machine, l.line_no, l.n_UL, l.T_drying, l.t_duration AS t_raw,
         TRY_CAST(NULLIF(regexp_extract(trim(l.t_duration), '^(\d+)', 1), '') AS BIGINT) AS t_key,
         CAST(replace(trim(l.m_diff_mean), ',', '.') AS DOUBLE) AS dryness,
         list_contains(m.setting_columns, 't_duration') AS single,
         list_contains(m.setting_columns, 'n_UL') AND list_contains(m.setting_columns, 'T_drying') AS pair
  FROM latest l JOIN machines m ON m.machine = l.machine
  WHERE l.n_set IS NOT NULL
    AND NULLIF(trim(l.m_before), '') IS NOT NULL AND NULLIF(trim(l.m_after), '') IS NOT NULL
    AND NULLIF(trim(l.m_diff), '') IS NOT NULL AND NULLIF(trim(l.m_diff_mean), '') IS NOT NULL
    AND (NOT list_contains(m.setting_columns, 'n_UL') OR l.n_UL IS NOT NULL)
    AND (NOT list_contains(m.setting_columns, 'T_drying') OR l.T_drying IS NOT NULL)
    AND (NOT list_contains(m.setting_columns, 't_duration') OR NULLIF(trim(l.t_duration), '') IS NOT NULL)
), single_labels AS (
  SELECT machine, t_key, arg_min(dryness, line_no) AS dryness FROM lines WHERE single AND t_key IS NOT NULL GROUP BY ALL
), pair_labels AS (
  SELECT machine, T_drying, n_UL, arg_min(dryness, line_no) AS dryness FROM lines
  WHERE NOT single AND pair GROUP BY ALL
), labelled AS (
  SELECT t.*,
         CASE WHEN list_contains(m.setting_columns, 't_duration') THEN s.dryness
              WHEN list_contains(m.setting_columns, 'n_UL') AND list_contains(m.setting_columns, 'T_drying') THEN p.dryness
         END AS dryness
  FROM tagged t
  LEFT JOIN machines m ON m.machine = t.machine
  LEFT JOIN single_labels s ON s.machine = t.machine AND s.t_key = t.t_duration
  LEFT JOIN pair_labels p ON p.machine = t.machine AND p.T_drying = t.T_drying AND p.n_UL = t.n_UL
), valid AS (
  SELECT * FROM runs WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND start_time <= end_time
), settings AS (
  SELECT machine, n_UL, T_drying, t_duration, count(*) AS runs FROM valid GROUP BY ALL
), cov AS (
  SELECT g.machine, g.n_UL, g.T_drying, g.t_duration, g.runs,
         (SELECT count(*) FROM labelled l WHERE l.machine = g.machine AND l.n_UL IS NOT DISTINCT FROM g.n_UL
            AND l.T_drying IS NOT DISTINCT FROM g.T_drying AND l.t_duration IS NOT DISTINCT FROM g.t_duration) AS readings,
         CASE WHEN list_contains(m.setting_columns, 't_duration') THEN s.dryness
              WHEN list_contains(m.setting_columns, 'n_UL') AND list_contains(m.setting_columns, 'T_drying') THEN p.dryness
         END AS dryness
  FROM settings g
  LEFT JOIN machines m ON m.machine = g.machine
  LEFT JOIN single_labels s ON s.machine = g.machine AND s.t_key = g.t_duration
  LEFT JOIN pair_labels p ON p.machine = g.machine AND p.T_drying = g.T_drying AND p.n_UL = g.n_UL
)
SELECT machine, n_UL, T_drying, t_duration, runs, readings, dryness, dryness IS NOT NULL AS labelled FROM cov
