-- Delivered files named by each path argument of each request.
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
)
SELECT request_id, CAST(position AS INTEGER) AS position, CAST(file_id AS BIGINT) AS file_id,
       CAST(role AS VARCHAR) AS role
FROM resolved
