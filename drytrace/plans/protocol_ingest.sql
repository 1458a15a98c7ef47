-- Typed protocol lines with their 1-based place in the machine's start order.
SELECT machine, source_file, line_no,
       strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
       strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time,
       n_UL, T_drying, t_duration,
       row_number() OVER (PARTITION BY machine ORDER BY strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') ASC NULLS LAST,
                          source_file, line_no) AS run_order
FROM run_protocols
