-- Per run and recorder channel: root mean square distance by minute from the mean of the other runs with the same setting.
WITH runs AS (
  SELECT machine, source_file AS f, line_no AS l, n_UL, T_drying, t_duration,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS s, strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS e
  FROM run_protocols
), once AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM recorder_readings WHERE Timestamp IS NOT NULL
), won AS (
  SELECT x.* EXCLUDE (n_UL), r.f, r.l, r.s, r.n_UL, r.T_drying, r.t_duration
  FROM once x JOIN runs r ON r.machine = x.machine AND x.Timestamp BETWEEN r.s AND r.e
  QUALIFY row_number() OVER (PARTITION BY x.source_file, x.line_no ORDER BY r.s DESC, r.f DESC, r.l DESC) = 1
), kinds AS (
  SELECT DISTINCT ON (machine) machine, coalesce(setting_columns, []) AS c FROM machines
), curves AS (
  SELECT w.machine, f, l, CAST(floor(epoch(Timestamp - s) / 60) AS BIGINT) AS minute,
         [CASE WHEN list_contains(c, 'n_UL') THEN n_UL END, CASE WHEN list_contains(c, 'T_drying') THEN T_drying END,
          CASE WHEN list_contains(c, 't_duration') THEN t_duration END] AS setting,
         avg(drum_speed_rpm) FILTER (NOT isnan(drum_speed_rpm)) AS drum_speed_rpm, avg(air_temp_c) FILTER (NOT isnan(air_temp_c)) AS air_temp_c,
         avg(humidity_pct) FILTER (NOT isnan(humidity_pct)) AS humidity_pct, avg(motor_current_a) FILTER (NOT isnan(motor_current_a)) AS motor_current_a
  FROM won w JOIN kinds USING (machine)
  WHERE (NOT list_contains(c, 'n_UL') OR n_UL IS NOT NULL) AND (NOT list_contains(c, 'T_drying') OR T_drying IS NOT NULL)
    AND (NOT list_contains(c, 't_duration') OR t_duration IS NOT NULL)
  GROUP BY ALL
), points AS (
  UNPIVOT curves ON drum_speed_rpm, air_temp_c, humidity_pct, motor_current_a INTO NAME channel VALUE v
), pairs AS (
  SELECT a.machine, a.f, a.l, a.channel, a.minute, a.v, b.f AS other_f, b.l AS other_l, b.v AS other_v
  FROM points a JOIN points b ON a.machine = b.machine AND a.setting IS NOT DISTINCT FROM b.setting AND a.channel = b.channel AND a.minute = b.minute
  WHERE (a.f, a.l) <> (b.f, b.l)
), apart AS (
  SELECT machine, f, l, channel, minute, any_value(v) - avg(other_v) AS d FROM pairs GROUP BY ALL
), used AS (
  SELECT machine, f, l, channel, count(DISTINCT (other_f, other_l)) AS repeats FROM pairs GROUP BY ALL
)
SELECT machine, f AS run_source_file, l AS run_line_no, channel, any_value(repeats) AS repeats, count(*) AS minutes, sqrt(avg(d * d)) AS deviation
FROM apart JOIN used USING (machine, f, l, channel) GROUP BY ALL
