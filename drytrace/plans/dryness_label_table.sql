-- Complete lines of each machine's latest weighing sheet: keys and stored label.
WITH latest AS (
  SELECT w.* FROM weighing_sheets w
  WHERE w.source_file = (SELECT max(source_file) FROM weighing_sheets x WHERE x.machine = w.machine)
)
SELECT l.machine, l.source_file, l.line_no,
       CASE WHEN list_contains(m.setting_columns, 'n_UL') THEN l.n_UL END AS n_UL,
       CASE WHEN list_contains(m.setting_columns, 'T_drying') THEN l.T_drying END AS T_drying,
       CASE WHEN list_contains(m.setting_columns, 't_duration')
            THEN TRY_CAST(NULLIF(regexp_extract(trim(l.t_duration), '^(\d+)', 1), '') AS BIGINT) END AS t_duration,
       CAST(replace(trim(l.m_diff_mean), ',', '.') AS DOUBLE) AS m_diff_mean
FROM latest l LEFT JOIN machines m ON m.machine = l.machine
WHERE l.n_set IS NOT NULL
  AND NULLIF(trim(l.m_before), '') IS NOT NULL AND NULLIF(trim(l.m_after), '') IS NOT NULL
  AND NULLIF(trim(l.m_diff), '') IS NOT NULL AND NULLIF(trim(l.m_diff_mean), '') IS NOT NULL
  AND (NOT coalesce(list_contains(m.setting_columns, 'n_UL'), false) OR l.n_UL IS NOT NULL)
  AND (NOT coalesce(list_contains(m.setting_columns, 'T_drying'), false) OR l.T_drying IS NOT NULL)
  AND (NOT coalesce(list_contains(m.setting_columns, 't_duration'), false) OR NULLIF(trim(l.t_duration), '') IS NOT NULL)
