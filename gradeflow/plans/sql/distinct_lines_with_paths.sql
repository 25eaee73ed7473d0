-- Every distinct line with its file's path, trailing carriage return removed.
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
SELECT l.line_id, f.path, l.line_no, l.value
FROM lines l LEFT JOIN sample_files f USING (file_id)
