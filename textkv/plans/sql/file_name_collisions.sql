-- Planned file names that are equal ignoring letter case, per sink setting.
WITH keys AS (SELECT route_key, row_number() OVER (ORDER BY route_key) - 1 AS idx, count(*) OVER () AS n
              FROM (SELECT DISTINCT route_key FROM routed_records WHERE route_key IS NOT NULL)),
ext AS (SELECT *, CASE WHEN extension IS NULL OR extension = '' THEN ''
                       WHEN starts_with(extension, '.') THEN extension ELSE '.' || extension END AS e
        FROM sink_specs),
planned AS (SELECT spec_id, route_key,
  CASE WHEN shard_template IS NOT NULL THEN
    base || array_to_string(list_transform(regexp_extract_all(shard_template, 'S+|N+|[^SN]+'),
      lambda p: CASE WHEN starts_with(p, 'S') THEN CASE WHEN length(CAST(idx AS VARCHAR)) >= length(p) THEN CAST(idx AS VARCHAR) ELSE lpad(CAST(idx AS VARCHAR), CAST(length(p) AS INTEGER), '0') END
                     WHEN starts_with(p, 'N') THEN CASE WHEN length(CAST(n AS VARCHAR)) >= length(p) THEN CAST(n AS VARCHAR) ELSE lpad(CAST(n AS VARCHAR), CAST(length(p) AS INTEGER), '0') END
                     ELSE p END), '') || e
  ELSE base || replace(replace(naming, '{key}', CASE WHEN left(route_key, 1) = '.' THEN '%2E' || url_encode(substr(route_key, 2)) WHEN left(route_key, 1) = '_' THEN '%5F' || url_encode(substr(route_key, 2)) ELSE url_encode(route_key) END), '{uid}', 'u0') || e END AS file_name
FROM keys, ext)
SELECT spec_id, lower(file_name) AS folded_name, count(*) AS n_keys,
       list_sort(list(route_key)) AS route_keys
FROM planned GROUP BY 1, 2 HAVING count(*) >= 2
