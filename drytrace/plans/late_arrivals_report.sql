-- Per machine: rows, rows received more than one hour after measuring, their files, the largest delay.
SELECT machine, count(*) AS "rows",
       count(*) FILTER (WHERE Timestamp IS NOT NULL AND received_at - Timestamp > INTERVAL 1 HOUR) AS late_rows,
       count(DISTINCT source_file) FILTER (WHERE Timestamp IS NOT NULL AND received_at - Timestamp > INTERVAL 1 HOUR) AS late_files,
       CAST(floor(max(epoch_us(received_at) - epoch_us(Timestamp)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM recorder_readings GROUP BY machine
