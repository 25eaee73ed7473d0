-- Current samples with every negative measure replaced by 0.0.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY revision DESC) AS rn
    FROM graded_samples
),
current AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT sample_id, list_transform(x, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END) AS x FROM current
