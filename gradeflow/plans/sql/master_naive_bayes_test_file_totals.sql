-- Per test file with good records: records, quarantined lines, correct predictions and accuracy.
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
master AS (
    SELECT c.* FROM classified c JOIN sample_files f USING (file_id)
    WHERE f.path = 'landing/lab-central/train/master/graded-master.csv'
),
label_counts AS (SELECT label, count(*) AS n FROM master GROUP BY label),
totals AS (SELECT sum(n) AS total, count(*) AS labels FROM label_counts),
feature_sums AS (
    SELECT label, j, sum(CASE WHEN x[j] > 0 AND x[j] < CAST('Infinity' AS DOUBLE) THEN x[j] ELSE 0.0 END) AS s
    FROM master, range(1, 12) AS r(j)
    GROUP BY label, j
),
label_sums AS (SELECT label, sum(s) AS s_total FROM feature_sums GROUP BY label),
model AS (
    SELECT f.label, f.j,
           ln((f.s + 1) / (ls.s_total + 11)) AS log_likelihood,
           ln((c.n + 1.0) / (t.total + t.labels)) AS log_prior
    FROM feature_sums f JOIN label_sums ls USING (label) JOIN label_counts c USING (label)
    CROSS JOIN totals t
),
file_bad AS (
    SELECT file_id, count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines
    FROM classified GROUP BY file_id
),
test_lines AS (
    SELECT c.* FROM classified c JOIN sample_files f USING (file_id) WHERE f.role = 'test'
),
scores AS (
    SELECT t.line_id, t.file_id, t.label, m.label AS candidate,
           any_value(m.log_prior) + sum(m.log_likelihood * CASE WHEN t.x[m.j] > 0 AND t.x[m.j] < CAST('Infinity' AS DOUBLE) THEN t.x[m.j] ELSE 0.0 END) AS score
    FROM test_lines t CROSS JOIN model m
    WHERE t.reason IS NULL
    GROUP BY t.line_id, t.file_id, t.label, m.label
),
scored AS (
    SELECT line_id, file_id, label, first(candidate ORDER BY score DESC, candidate ASC) AS prediction
    FROM scores GROUP BY line_id, file_id, label
),
file_totals AS (
    SELECT t.file_id,
           count(*) FILTER (WHERE t.reason IS NULL) AS n,
           count(*) FILTER (WHERE t.reason IS NOT NULL) AS bad,
           count(s.line_id) FILTER (WHERE s.prediction = s.label) AS correct
    FROM test_lines t LEFT JOIN scored s USING (line_id)
    GROUP BY t.file_id
)
SELECT file_id, CAST(n AS BIGINT) AS n, CAST(bad AS BIGINT) AS bad, CAST(correct AS BIGINT) AS correct,
       correct / n AS accuracy
FROM file_totals WHERE n > 0
