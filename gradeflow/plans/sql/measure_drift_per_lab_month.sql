-- Per cleaned lab, month and measure: mean of usable current samples, the train split's
-- mean, and the difference in train standard deviations.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY revision DESC) AS rn
    FROM graded_samples
),
usable AS (
    SELECT lower(trim(lab)) AS lab, CAST(date_trunc('month', measured_at) AS DATE) AS month,
           CASE WHEN sample_id % 5 = 0 THEN 'holdout' ELSE 'train' END AS split, x
    FROM ranked
    WHERE rn = 1 AND grade BETWEEN 1 AND 10 AND x IS NOT NULL AND len(x) = 11
      AND NOT list_bool_or(list_transform(x, lambda v: v IS NULL OR isnan(v)))
),
long AS (SELECT lab, month, split, CAST(j - 1 AS INTEGER) AS feature, x[j] AS v FROM usable, range(1, 12) r(j)),
train AS (SELECT feature, avg(v) AS train_mean, stddev_samp(v) AS train_sd FROM long WHERE split = 'train' GROUP BY feature),
groups AS (SELECT lab, month, count(*) AS n FROM usable GROUP BY lab, month),
means AS (SELECT lab, month, feature, avg(v) AS mean FROM long GROUP BY lab, month, feature)
SELECT m.lab, m.month, m.feature, CAST(g.n AS BIGINT) AS n, m.mean, t.train_mean,
       CASE WHEN t.train_sd > 0 THEN (m.mean - t.train_mean) / t.train_sd END AS shift
FROM means m JOIN groups g ON g.lab IS NOT DISTINCT FROM m.lab AND g.month = m.month
JOIN train t USING (feature)
