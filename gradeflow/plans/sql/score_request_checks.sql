-- Model-type check of every score request and the model kind it selects.
WITH checked AS (
    SELECT request_id, argv[1] AS model_type_arg,
           CASE WHEN regexp_full_match(argv[1], '[+-]?[0-9]+') THEN TRY_CAST(argv[1] AS INTEGER) END AS t,
           len(argv) AS n
    FROM job_requests WHERE kind = 'score'
),
status AS (
    SELECT *, CASE WHEN n < 3 THEN 'usage' WHEN t IS NULL THEN 'bad_model_type' ELSE 'ok' END AS status
    FROM checked
)
SELECT request_id, model_type_arg,
       CASE WHEN status = 'ok' THEN
           CASE t WHEN 0 THEN 'logistic_regression' WHEN 1 THEN 'naive_bayes'
                  WHEN 2 THEN 'decision_tree' ELSE 'random_forest' END END AS model,
       status
FROM status
