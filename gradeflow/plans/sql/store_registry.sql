-- Per store root, the latest successful train request that wrote it and its number of runs.
WITH args AS (
    SELECT r.request_id, r.kind, r.submitted_at, r.argv, p.position, r.argv[p.position] AS path
    FROM job_requests r,
         (VALUES ('train', 1), ('train', 2), ('score', 3)) AS p(kind, position)
    WHERE p.kind = r.kind AND len(r.argv) >= 3
),
matched AS (
    SELECT a.request_id, a.position, f.file_id, f.role
    FROM args a JOIN sample_files f
      ON CASE WHEN suffix(a.path, '/') THEN starts_with(f.path, a.path) ELSE f.path = a.path END
),
resolved AS (
    SELECT * FROM matched
    UNION ALL
    SELECT a.request_id, a.position, NULL, NULL
    FROM args a
    WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.request_id = a.request_id AND m.position = a.position)
),
lines AS (
    SELECT line_id,
           any_value(file_id) AS file_id,
           any_value(line_no) AS line_no,
           any_value(CASE WHEN right(value, 1) = chr(13) THEN left(value, length(value) - 1)
                          ELSE value END) AS value,
           any_value(received_at) AS received_at
    FROM sample_lines
    GROUP BY line_id
),
kept AS (SELECT * FROM lines WHERE NOT contains(value, '""')),
split AS (
    SELECT *,
           CASE WHEN regexp_replace(value, ';+$', '') = '' THEN CAST([] AS VARCHAR[])
                ELSE string_split(regexp_replace(value, ';+$', ''), ';') END AS fields
    FROM kept
),
parsed AS (
    SELECT *,
           len(fields) AS n_fields,
           list_transform(fields, lambda f:
               CASE WHEN regexp_full_match(f, '[\x00-\x20]*([+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?))[\x00-\x20]*')
                    THEN CAST(regexp_extract(f, '^[\x00-\x20]*([+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?))[\x00-\x20]*$', 1) AS DOUBLE)
               END) AS vals
    FROM split
),
classified AS (
    SELECT *,
           CASE WHEN n_fields >= 1 THEN vals[n_fields] - 1 END AS label,
           CASE WHEN n_fields >= 1 AND NOT list_bool_or(list_transform(list_slice(vals, 1, n_fields - 1), lambda v: v IS NULL))
                THEN list_slice(vals, 1, n_fields - 1)
                WHEN n_fields = 1 THEN CAST([] AS DOUBLE[]) END AS x,
           CASE WHEN n_fields = 0 THEN 'no_fields'
                WHEN list_bool_or(list_transform(vals, lambda v: v IS NULL)) THEN 'bad_number'
                WHEN n_fields - 1 <> 11 THEN 'wrong_width'
                WHEN vals[n_fields] NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN 'bad_grade'
           END AS reason
    FROM parsed
),
bad_files AS (SELECT DISTINCT file_id FROM classified WHERE reason IS NOT NULL),
per_request AS (
    SELECT r.request_id, r.submitted_at, r.argv[3] AS store_root,
           count(DISTINCT res.file_id) FILTER (WHERE res.position = 1) AS train_files,
           count(DISTINCT res.file_id) FILTER (WHERE res.position = 2) AS validation_files,
           count(b.file_id) AS bad
    FROM job_requests r
    JOIN resolved res USING (request_id)
    LEFT JOIN bad_files b ON b.file_id = res.file_id
    WHERE r.kind = 'train' AND len(r.argv) >= 3
    GROUP BY r.request_id, r.submitted_at, r.argv[3]
),
ok AS (SELECT * FROM per_request WHERE train_files > 0 AND validation_files > 0 AND bad = 0)
SELECT store_root,
       CAST(arg_max(request_id, (submitted_at, request_id)) AS BIGINT) AS request_id,
       max(submitted_at) AS submitted_at,
       CAST(arg_max(train_files, (submitted_at, request_id)) AS BIGINT) AS train_files,
       CAST(arg_max(validation_files, (submitted_at, request_id)) AS BIGINT) AS validation_files,
       CAST(count(*) AS BIGINT) AS runs
FROM ok
GROUP BY store_root
