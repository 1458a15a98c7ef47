-- Typed lines of each machine's latest weighing sheet.
WITH latest AS (
  SELECT w.* FROM weighing_sheets w
  WHERE w.source_file = (SELECT max(source_file) FROM weighing_sheets x WHERE x.machine = w.machine)
)
SELECT machine, source_file, line_no, n_UL, T_drying, t_duration, n_set,
       CAST(replace(NULLIF(trim(m_before), ''), ',', '.') AS DOUBLE) AS m_before,
       CAST(replace(NULLIF(trim(m_after), ''), ',', '.') AS DOUBLE) AS m_after,
       CAST(replace(NULLIF(trim(m_diff), ''), ',', '.') AS DOUBLE) AS m_diff,
       CAST(replace(NULLIF(trim(m_diff_mean), ''), ',', '.') AS DOUBLE) AS m_diff_mean
FROM latest
