-- The ten kept lines with the smallest line numbers of each file, parsed.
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no, line_id) AS rn FROM classified
)
SELECT file_id, line_no, value, label, x FROM ranked WHERE rn <= 10
