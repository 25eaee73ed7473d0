-- Accuracy and support-weighted precision, recall and F1 of naive Bayes on the holdout split.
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
holdout AS (SELECT * FROM examples WHERE split = 'holdout'),
scores AS (
    SELECT h.sample_id, h.label, m.label AS candidate,
           any_value(m.log_prior)
             + sum(m.log_likelihood
                   * CASE WHEN h.features[m.j] > 0 AND h.features[m.j] < CAST('Infinity' AS DOUBLE) THEN h.features[m.j] ELSE 0.0 END) AS score
    FROM holdout h CROSS JOIN model m
    GROUP BY h.sample_id, h.label, m.label
),
scored AS (
    SELECT sample_id, label, first(candidate ORDER BY score DESC, candidate ASC) AS prediction
    FROM scores
    GROUP BY sample_id, label
),
conf AS (SELECT label, prediction, count(*) AS n FROM scored GROUP BY label, prediction),
by_label AS (
    SELECT label, sum(n) AS support, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
    FROM conf GROUP BY label
),
by_prediction AS (SELECT prediction AS label, sum(n) AS predicted FROM conf GROUP BY prediction),
per_class AS (
    SELECT coalesce(a.label, b.label) AS label,
           CAST(coalesce(a.support, 0) AS BIGINT) AS support,
           CAST(coalesce(b.predicted, 0) AS BIGINT) AS predicted,
           CAST(coalesce(a.tp, 0) AS BIGINT) AS true_positive
    FROM by_label a FULL OUTER JOIN by_prediction b ON a.label = b.label
),
metrics AS (
    SELECT *,
           CASE WHEN predicted > 0 THEN true_positive / predicted ELSE 0.0 END AS precision,
           CASE WHEN support > 0 THEN true_positive / support ELSE 0.0 END AS recall
    FROM per_class
),
with_f1 AS (
    SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
    FROM metrics
)
SELECT CAST(sum(support) AS BIGINT) AS n,
       sum(true_positive) / sum(support) AS accuracy,
       sum(precision * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM with_f1
