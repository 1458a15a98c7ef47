-- Recomputed m_after - m_before beside the stored m_diff, exact decimals.
WITH d AS (
  SELECT machine, source_file, line_no,
         CAST(CAST(replace(NULLIF(trim(m_after), ''), ',', '.') AS DECIMAL(18,6))
              - CAST(replace(NULLIF(trim(m_before), ''), ',', '.') AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS computed,
         CAST(replace(NULLIF(trim(m_diff), ''), ',', '.') AS DECIMAL(18,6)) AS stored
  FROM weighing_sheets
)
SELECT machine, source_file, line_no, computed, stored, abs(computed - stored) > 0.00005 AS mismatch FROM d
