-- Per infrared block: keys, count and mean of non-null temperatures, the stored mean.
WITH typed AS (
  SELECT machine, source_file, line_no,
         CAST(replace(NULLIF(trim(IR_temp), ''), ',', '.') AS DOUBLE) AS IR_temp,
         CAST(replace(NULLIF(trim(IR_mean), ''), ',', '.') AS DOUBLE) AS IR_mean,
         n_UL, T_dryness, t_duration_impulse, num_testrun
  FROM ir_samples
), marked AS (
  SELECT *, max(CASE WHEN IR_mean IS NOT NULL OR n_UL IS NOT NULL OR T_dryness IS NOT NULL
                       OR t_duration_impulse IS NOT NULL OR num_testrun IS NOT NULL THEN line_no END)
            OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_line_no
  FROM typed
), agg AS (
  SELECT m.machine, m.source_file, m.block_line_no, s.n_UL, s.T_dryness, s.t_duration_impulse, s.num_testrun,
         count(m.IR_temp) AS n, avg(m.IR_temp) AS mean_ir, any_value(s.IR_mean) AS stored_mean
  FROM marked m JOIN typed s ON s.source_file = m.source_file AND s.line_no = m.block_line_no
  GROUP BY ALL
)
SELECT *, abs(mean_ir - stored_mean) > 0.005 AS differs FROM agg
