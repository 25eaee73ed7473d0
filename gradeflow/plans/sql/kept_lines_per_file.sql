-- Kept lines (no doubled quote) per delivered file, replays once.
WITH lines AS (
    SELECT line_id,
           any_value(file_id) AS file_id,
           any_value(line_no) AS line_no,
           any_value(CASE WHEN right(value, 1) = chr(13) THEN left(value, length(value) - 1)
                          ELSE value END) AS value,
           any_value(received_at) AS received_at
    FROM sample_lines
    GROUP BY line_id
)
SELECT f.file_id, f.path, CAST(count(l.line_id) AS BIGINT) AS n
FROM sample_files f
LEFT JOIN lines l ON l.file_id = f.file_id AND NOT contains(l.value, '""')
GROUP BY f.file_id, f.path
