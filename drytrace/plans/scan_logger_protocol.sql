-- Logger-protocol intervals, blank lines left out.
SELECT machine, source_file, line_no,
       strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
       strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time
FROM logger_protocols
WHERE NULLIF(trim(start_time), '') IS NOT NULL OR NULLIF(trim(end_time), '') IS NOT NULL
