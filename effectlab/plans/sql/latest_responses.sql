-- One response per (run, question, seed): latest successful attempt, else latest attempt.
WITH once AS (SELECT * FROM model_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
marked AS (SELECT *, call_ok AND completion IS NOT NULL AS ok FROM once)
SELECT run_id, id, seed, response_id, count(*) OVER (PARTITION BY run_id, id, seed) AS attempts, ok, completion,
       requested_at
FROM marked
QUALIFY row_number() OVER (PARTITION BY run_id, id, seed ORDER BY ok DESC, requested_at DESC, response_id DESC) = 1
