-- Per weighing block: recomputed mean of stored m_diff without placeholder lines, and the stored mean.
WITH typed AS (
  SELECT machine, source_file, line_no, n_UL, T_drying, t_duration,
         CAST(replace(NULLIF(trim(m_before), ''), ',', '.') AS DOUBLE) AS mb,
         CAST(replace(NULLIF(trim(m_after), ''), ',', '.') AS DOUBLE) AS ma,
         CAST(replace(NULLIF(trim(m_diff), ''), ',', '.') AS DOUBLE) AS md,
         CAST(replace(NULLIF(trim(m_diff_mean), ''), ',', '.') AS DOUBLE) AS mm,
         n_UL IS NOT NULL OR T_drying IS NOT NULL OR NULLIF(trim(t_duration), '') IS NOT NULL AS is_start
  FROM weighing_sheets
), blocks AS (
  SELECT *, max(CASE WHEN is_start THEN line_no END) OVER (PARTITION BY source_file ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_line_no
  FROM typed
), agg AS (
  SELECT machine, source_file, block_line_no,
         max(CASE WHEN line_no = block_line_no THEN n_UL END) AS n_UL,
         max(CASE WHEN line_no = block_line_no THEN T_drying END) AS T_drying,
         max(CASE WHEN line_no = block_line_no
             THEN TRY_CAST(NULLIF(regexp_extract(trim(t_duration), '^(\d+)', 1), '') AS BIGINT) END) AS t_duration,
         count(*) FILTER (WHERE md IS NOT NULL AND NOT coalesce(mb = 0 AND ma = 0 AND md = 0, false)) AS n_lines,
         avg(md) FILTER (WHERE md IS NOT NULL AND NOT coalesce(mb = 0 AND ma = 0 AND md = 0, false)) AS mean_m_diff,
         max(CASE WHEN line_no = block_line_no THEN mm END) AS stored_mean
  FROM blocks WHERE block_line_no IS NOT NULL GROUP BY ALL
)
SELECT *, abs(mean_m_diff - stored_mean) > 0.00005 AS differs FROM agg
