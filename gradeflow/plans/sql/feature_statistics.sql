-- Count, range, mean, sample standard deviation and negatives of each feature.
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
values_by_feature AS (
    SELECT CAST(j - 1 AS INTEGER) AS feature, features[j] AS v
    FROM examples, range(1, 12) AS r(j)
)
SELECT feature,
       CAST(count(v) AS BIGINT) AS n,
       min(v) AS min, max(v) AS max, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev,
       CAST(count(*) FILTER (WHERE v < 0) AS BIGINT) AS negatives
FROM values_by_feature
GROUP BY feature
