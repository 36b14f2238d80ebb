-- Requests of the first run (in byte order) without a successful stored response, with their attempts so far.
WITH grid AS (
  SELECT DISTINCT id, CAST(s.seed AS INTEGER) AS seed
  FROM gene_pairs CROSS JOIN (VALUES (42), (43), (44)) AS s(seed) WHERE usage IN ('Public', 'Private')
),
log AS (
  SELECT * FROM model_responses WHERE run_id = (SELECT min(run_id) FROM model_responses)
  QUALIFY row_number() OVER (PARTITION BY response_id) = 1
),
done AS (SELECT DISTINCT id, seed FROM log WHERE call_ok AND completion IS NOT NULL),
attempts AS (SELECT id, seed, count(*) AS attempts FROM log GROUP BY id, seed)
SELECT (SELECT min(run_id) FROM model_responses) AS run_id, g.id, g.seed, coalesce(a.attempts, 0) AS attempts
FROM grid g LEFT JOIN attempts a USING (id, seed)
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.id = g.id AND d.seed = g.seed)
