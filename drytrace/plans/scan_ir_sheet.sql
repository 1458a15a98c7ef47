-- Typed infrared lines with the keys of their block's first line.
WITH typed AS (
  SELECT machine, source_file, line_no, sample_number,
         CAST(replace(NULLIF(trim(IR_temp), ''), ',', '.') AS DOUBLE) AS IR_temp,
         CAST(replace(NULLIF(trim(IR_mean), ''), ',', '.') AS DOUBLE) AS IR_mean,
         n_UL, T_dryness, t_duration_impulse, num_testrun
  FROM ir_samples
), marked AS (
  SELECT *, max(CASE WHEN IR_mean IS NOT NULL OR n_UL IS NOT NULL OR T_dryness IS NOT NULL
                       OR t_duration_impulse IS NOT NULL OR num_testrun IS NOT NULL THEN line_no END)
            OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_start
  FROM typed
)
SELECT m.machine, m.source_file, m.line_no, m.sample_number, m.IR_temp, m.IR_mean, m.block_start,
       s.n_UL, s.T_dryness, s.t_duration_impulse, s.num_testrun
FROM marked m LEFT JOIN typed s ON s.source_file = m.source_file AND s.line_no = m.block_start
