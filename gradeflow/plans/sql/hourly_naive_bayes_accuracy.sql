-- Naive Bayes accuracy per hour of measurement over first revisions of usable holdout samples
-- received at most 24 hours after measurement.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY revision DESC) AS rn
    FROM graded_samples
),
current AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
examples AS (
    SELECT sample_id,
           CAST(grade - 1 AS DOUBLE) AS label,
           x AS features,
           CASE WHEN sample_id % 5 = 0 THEN 'holdout' ELSE 'train' END AS split
    FROM current
    WHERE grade BETWEEN 1 AND 10
      AND x IS NOT NULL
      AND len(x) = 11
      AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v)))
),
train AS (SELECT * FROM examples WHERE split = 'train'),
label_counts AS (SELECT label, count(*) AS n FROM train GROUP BY label),
totals AS (SELECT sum(n) AS total, count(*) AS labels FROM label_counts),
feature_sums AS (
    SELECT label, j,
           sum(CASE WHEN features[j] > 0 AND features[j] < CAST('Infinity' AS DOUBLE) THEN features[j] ELSE 0.0 END) AS s
    FROM train, range(1, 12) AS r(j)
    GROUP BY label, j
),
label_sums AS (SELECT label, sum(s) AS s_total FROM feature_sums GROUP BY label),
model AS (
    SELECT f.label, f.j,
           ln((f.s + 1) / (ls.s_total + 11)) AS log_likelihood,
           ln((c.n + 1.0) / (t.total + t.labels)) AS log_prior,
           c.n
    FROM feature_sums f
    JOIN label_sums ls USING (label)
    JOIN label_counts c USING (label)
    CROSS JOIN totals t
),
first_revisions AS (
    SELECT DISTINCT sample_id, measured_at, received_at, x, grade
    FROM graded_samples
    WHERE revision = 1 AND grade BETWEEN 1 AND 10 AND x IS NOT NULL AND len(x) = 11
      AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v)))
      AND sample_id % 5 = 0
      AND received_at <= measured_at + INTERVAL 24 HOUR
),
scores AS (
    SELECT s.sample_id, s.measured_at, CAST(s.grade - 1 AS DOUBLE) AS label, m.label AS candidate,
           any_value(m.log_prior) + sum(m.log_likelihood * CASE WHEN s.x[m.j] > 0 AND s.x[m.j] < CAST('Infinity' AS DOUBLE) THEN s.x[m.j] ELSE 0.0 END) AS score
    FROM first_revisions s CROSS JOIN model m
    GROUP BY s.sample_id, s.measured_at, s.grade, m.label
),
scored AS (
    SELECT sample_id, measured_at, label, first(candidate ORDER BY score DESC, candidate ASC) AS prediction
    FROM scores GROUP BY sample_id, measured_at, label
)
SELECT date_trunc('hour', measured_at) AS window_start,
       CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM scored
GROUP BY date_trunc('hour', measured_at)
