-- Every line of every file as dropped, parsed or bad; late arrivals; declared count check.
WITH lines AS (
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
status AS (
    SELECT l.file_id, l.received_at,
           CASE WHEN contains(l.value, '""') THEN 'dropped'
                WHEN c.reason IS NULL THEN 'parsed' ELSE 'bad' END AS status
    FROM lines l LEFT JOIN classified c USING (line_id)
),
per_file AS (
    SELECT s.file_id,
           count(*) AS lines,
           count(*) FILTER (WHERE status = 'dropped') AS dropped,
           count(*) FILTER (WHERE status = 'parsed') AS parsed,
           count(*) FILTER (WHERE status = 'bad') AS bad,
           count(*) FILTER (WHERE s.received_at > f.delivered_at + INTERVAL 24 HOUR) AS late
    FROM status s JOIN sample_files f USING (file_id)
    GROUP BY s.file_id
)
SELECT f.file_id, f.lab, f.role,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(p.dropped, 0) AS BIGINT) AS dropped,
       CAST(coalesce(p.parsed, 0) AS BIGINT) AS parsed,
       CAST(coalesce(p.bad, 0) AS BIGINT) AS bad,
       CAST(coalesce(p.late, 0) AS BIGINT) AS late,
       f.declared_rows,
       CASE WHEN f.declared_rows IS NOT NULL THEN coalesce(p.parsed, 0) = f.declared_rows END AS matches
FROM sample_files f LEFT JOIN per_file p USING (file_id)
