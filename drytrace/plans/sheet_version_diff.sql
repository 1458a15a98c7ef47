-- Labels of superseded weighing-sheet files beside the latest file's label for the same key.
WITH lines AS (
  SELECT l.machine, l.source_file, l.line_no,
         CASE WHEN list_contains(m.setting_columns, 'n_UL') THEN l.n_UL END AS n_UL,
         CASE WHEN list_contains(m.setting_columns, 'T_drying') THEN l.T_drying END AS T_drying,
         CASE WHEN list_contains(m.setting_columns, 't_duration')
              THEN TRY_CAST(NULLIF(regexp_extract(trim(l.t_duration), '^(\d+)', 1), '') AS BIGINT) END AS t_duration,
         CAST(replace(trim(l.m_diff_mean), ',', '.') AS DOUBLE) AS label,
         list_contains(m.setting_columns, 't_duration') AS single,
         list_contains(m.setting_columns, 'n_UL') AND list_contains(m.setting_columns, 'T_drying') AS pair
  FROM weighing_sheets l JOIN machines m ON m.machine = l.machine
  WHERE l.n_set IS NOT NULL
    AND NULLIF(trim(l.m_before), '') IS NOT NULL AND NULLIF(trim(l.m_after), '') IS NOT NULL
    AND NULLIF(trim(l.m_diff), '') IS NOT NULL AND NULLIF(trim(l.m_diff_mean), '') IS NOT NULL
    AND (NOT list_contains(m.setting_columns, 'n_UL') OR l.n_UL IS NOT NULL)
    AND (NOT list_contains(m.setting_columns, 'T_drying') OR l.T_drying IS NOT NULL)
    AND (NOT list_contains(m.setting_columns, 't_duration') OR NULLIF(trim(l.t_duration), '') IS NOT NULL)
), keyed AS (
  SELECT * FROM lines WHERE (single AND t_duration IS NOT NULL) OR (NOT single AND pair)
), firsts AS (
  SELECT machine, source_file, n_UL, T_drying, t_duration, arg_min(label, line_no) AS label FROM keyed GROUP BY ALL
), latest AS (SELECT machine, max(source_file) AS f FROM weighing_sheets GROUP BY machine)
SELECT o.machine, o.source_file AS old_file, o.n_UL, o.T_drying, o.t_duration, o.label AS old_label,
       n.label AS latest_label, n.label - o.label AS delta
FROM firsts o JOIN latest x ON x.machine = o.machine AND o.source_file < x.f
LEFT JOIN firsts n ON n.machine = o.machine AND n.source_file = x.f
  AND n.n_UL IS NOT DISTINCT FROM o.n_UL AND n.T_drying IS NOT DISTINCT FROM o.T_drying
  AND n.t_duration IS NOT DISTINCT FROM o.t_duration
