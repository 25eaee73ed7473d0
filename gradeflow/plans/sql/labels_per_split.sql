-- Examples per split and label 0..9, zero rows included.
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
grid AS (
    SELECT s.split, CAST(l.label AS DOUBLE) AS label
    FROM (VALUES ('train'), ('holdout')) AS s(split), range(10) AS l(label)
),
counts AS (SELECT split, label, count(*) AS n FROM examples GROUP BY split, label),
filled AS (
    SELECT g.split, g.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n
    FROM grid g LEFT JOIN counts c USING (split, label)
)
SELECT split, label, n,
       CASE WHEN sum(n) OVER (PARTITION BY split) > 0
            THEN n / sum(n) OVER (PARTITION BY split) END AS share
FROM filled
