-- Unordered pairs of valid runs of one machine sharing at least one instant.
WITH runs AS (
  SELECT machine, source_file, line_no,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM run_protocols
), v AS (SELECT * FROM runs WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e)
SELECT a.machine, a.source_file AS a_source_file, a.line_no AS a_line_no, b.source_file AS b_source_file,
       b.line_no AS b_line_no, greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end,
       (a.s <= b.s AND b.e <= a.e) OR (b.s <= a.s AND a.e <= b.e) AS nested
FROM v a JOIN v b ON a.machine = b.machine AND (a.s, a.source_file, a.line_no) < (b.s, b.source_file, b.line_no)
 AND a.s <= b.e AND b.s <= a.e
