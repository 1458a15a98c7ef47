-- Per machine: defect counts of the weighing sheet file its labels come from.
WITH latest AS (
  SELECT w.* FROM weighing_sheets w
  WHERE w.source_file = (SELECT max(source_file) FROM weighing_sheets x WHERE x.machine = w.machine)
), typed AS (
  SELECT l.*, m.setting_columns,
         CAST(replace(NULLIF(trim(m_before), ''), ',', '.') AS DOUBLE) AS mb,
         CAST(replace(NULLIF(trim(m_after), ''), ',', '.') AS DOUBLE) AS ma,
         CAST(replace(NULLIF(trim(m_diff), ''), ',', '.') AS DOUBLE) AS md,
         CAST(replace(NULLIF(trim(m_diff_mean), ''), ',', '.') AS DOUBLE) AS mm,
         abs(CAST(replace(NULLIF(trim(m_after), ''), ',', '.') AS DECIMAL(18,6))
             - CAST(replace(NULLIF(trim(m_before), ''), ',', '.') AS DECIMAL(18,6))
             - CAST(replace(NULLIF(trim(m_diff), ''), ',', '.') AS DECIMAL(18,6))) > 0.00005 AS mismatch,
         l.n_UL IS NOT NULL OR l.T_drying IS NOT NULL OR NULLIF(trim(l.t_duration), '') IS NOT NULL AS is_start
  FROM latest l LEFT JOIN machines m ON m.machine = l.machine
), blocks AS (
  SELECT *, max(CASE WHEN is_start THEN line_no END) OVER (PARTITION BY source_file ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM typed
), block_rows AS (
  SELECT s.machine, s.source_file, s.line_no AS b, s.setting_columns,
         CASE WHEN list_contains(s.setting_columns, 't_duration')
              THEN TRY_CAST(NULLIF(regexp_extract(trim(s.t_duration), '^(\d+)', 1), '') AS BIGINT) END AS k_imp,
         CASE WHEN NOT list_contains(s.setting_columns, 't_duration') THEN s.T_drying END AS k_heat,
         CASE WHEN NOT list_contains(s.setting_columns, 't_duration') THEN s.n_UL END AS k_speed,
         s.n_set IS NULL OR NULLIF(trim(s.m_before), '') IS NULL OR NULLIF(trim(s.m_after), '') IS NULL
           OR NULLIF(trim(s.m_diff), '') IS NULL OR NULLIF(trim(s.m_diff_mean), '') IS NULL
           OR (coalesce(list_contains(s.setting_columns, 'n_UL'), false) AND s.n_UL IS NULL)
           OR (coalesce(list_contains(s.setting_columns, 'T_drying'), false) AND s.T_drying IS NULL)
           OR (coalesce(list_contains(s.setting_columns, 't_duration'), false) AND NULLIF(trim(s.t_duration), '') IS NULL) AS dropped,
         (SELECT abs(avg(x.md) - s.mm) > 0.00005 FROM blocks x WHERE x.source_file = s.source_file AND x.b = s.line_no
            AND x.md IS NOT NULL AND NOT coalesce(x.mb = 0 AND x.ma = 0 AND x.md = 0, false)) AS differs
  FROM typed s WHERE s.is_start
), block_stats AS (
  SELECT machine, count(*) AS blocks, count(*) FILTER (WHERE differs) AS mean_mismatches,
         count(*) FILTER (WHERE dropped) AS dropped_blocks,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM block_rows e WHERE e.source_file = r.source_file AND e.b < r.b
             AND e.k_imp IS NOT DISTINCT FROM r.k_imp AND e.k_heat IS NOT DISTINCT FROM r.k_heat AND e.k_speed IS NOT DISTINCT FROM r.k_speed)) AS repeated_keys
  FROM block_rows r GROUP BY machine
)
SELECT t.machine, t.source_file AS sheet_file, count(*) AS lines, count(*) FILTER (WHERE mismatch) AS diff_mismatches,
       coalesce(any_value(s.blocks), 0) AS blocks, coalesce(any_value(s.mean_mismatches), 0) AS mean_mismatches,
       count(*) FILTER (WHERE coalesce(mb = 0 AND ma = 0 AND md = 0, false)) AS placeholder_lines,
       coalesce(any_value(s.dropped_blocks), 0) AS dropped_blocks, coalesce(any_value(s.repeated_keys), 0) AS repeated_keys
FROM typed t LEFT JOIN block_stats s ON s.machine = t.machine
GROUP BY t.machine, t.source_file
