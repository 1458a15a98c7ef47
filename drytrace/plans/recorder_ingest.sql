-- Every recorder line with its 0-based position in the machine's time order; channel NaNs as null.
SELECT machine, source_file, line_no, Timestamp, received_at,
       CASE WHEN NOT isnan(drum_speed_rpm) THEN drum_speed_rpm END AS drum_speed_rpm,
       CASE WHEN NOT isnan(air_temp_c) THEN air_temp_c END AS air_temp_c,
       CASE WHEN NOT isnan(humidity_pct) THEN humidity_pct END AS humidity_pct,
       CASE WHEN NOT isnan(motor_current_a) THEN motor_current_a END AS motor_current_a,
       status, alarm_text, n_UL,
       row_number() OVER (PARTITION BY machine ORDER BY Timestamp ASC NULLS LAST, source_file, line_no) - 1 AS pos
FROM recorder_readings
