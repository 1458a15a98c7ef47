-- Every catalogued file with its role, name, readability and whether it is the weighing sheet in use.
WITH c AS (
  SELECT path, machine, length,
         CASE lower(folder) WHEN 'datarecorder' THEN 'recorder' WHEN 'protocoll_series' THEN 'protocol'
              WHEN 'protocoll_dryness' THEN 'weighings' WHEN 'lascar' THEN 'logger'
              WHEN 'lascar_protocoll' THEN 'logger_protocol' WHEN 'ir_temp' THEN 'ir' END AS role,
         string_split(path, '/')[-1] AS file_name
  FROM file_catalog
), r AS (
  SELECT *, role IS NOT NULL AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '_')
            AND NOT starts_with(file_name, '.') AS readable
  FROM c
)
SELECT path, machine, role, file_name, length, readable,
       coalesce(readable AND role = 'weighings' AND file_name = max(CASE WHEN readable AND role = 'weighings' THEN file_name END)
                OVER (PARTITION BY machine), false) AS latest
FROM r
