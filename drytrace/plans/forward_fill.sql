-- Weighing lines with block keys and label cells filled down per file.
SELECT machine, source_file, line_no,
       last_value(n_UL IGNORE NULLS) OVER w AS n_UL,
       last_value(T_drying IGNORE NULLS) OVER w AS T_drying,
       last_value(CASE WHEN NULLIF(trim(t_duration), '') IS NOT NULL THEN t_duration END IGNORE NULLS) OVER w AS t_duration,
       last_value(CASE WHEN NULLIF(trim(m_diff_mean), '') IS NOT NULL THEN m_diff_mean END IGNORE NULLS) OVER w AS m_diff_mean
FROM weighing_sheets
WINDOW w AS (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
