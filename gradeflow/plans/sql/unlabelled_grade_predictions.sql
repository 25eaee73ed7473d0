-- Naive Bayes grade for every current sample without a grade, with the grade's title.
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
unlabelled AS (
    SELECT *, grade IS NULL AND x IS NOT NULL AND len(x) = 11
              AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v))) AS ok
    FROM current WHERE grade IS NULL
),
scores AS (
    SELECT u.sample_id, m.label AS candidate,
           any_value(m.log_prior)
             + sum(m.log_likelihood * CASE WHEN u.x[m.j] > 0 AND u.x[m.j] < CAST('Infinity' AS DOUBLE) THEN u.x[m.j] ELSE 0.0 END) AS score
    FROM unlabelled u CROSS JOIN model m
    WHERE u.ok
    GROUP BY u.sample_id, m.label
),
best AS (
    SELECT sample_id, first(candidate ORDER BY score DESC, candidate ASC) AS prediction
    FROM scores GROUP BY sample_id
)
SELECT u.sample_id, u.revision, u.lab,
       CAST(b.prediction + 1 AS INTEGER) AS predicted_grade,
       g.title
FROM unlabelled u
LEFT JOIN best b USING (sample_id)
LEFT JOIN grade_scale g ON g.grade = CAST(b.prediction + 1 AS INTEGER)
