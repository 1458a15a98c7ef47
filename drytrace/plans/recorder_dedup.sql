-- Distinct recorder rows (all columns, nulls equal) with their number of copies.
SELECT machine, source_file, line_no, Timestamp, received_at, drum_speed_rpm, air_temp_c, humidity_pct,
       motor_current_a, status, alarm_text, n_UL, count(*) AS copies
FROM recorder_readings GROUP BY ALL
