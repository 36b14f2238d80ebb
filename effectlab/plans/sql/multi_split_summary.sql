-- Mean and sample deviation of DE AUROC, DIR AUROC and score over blocked splits 0, 1 and 2 of the solution.
WITH sol AS (
  SELECT DISTINCT id, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, usage
  FROM gene_pairs WHERE usage IN ('Public', 'Private')
),
subs AS (SELECT * FROM submission_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
runs AS (SELECT DISTINCT run_id FROM subs),
aligned AS (
  SELECT r.run_id, s.id, s.label, s.usage, u.row_id, u.prediction_up, u.prediction_down,
         u.row_id IS NOT NULL AS matched
  FROM sol s CROSS JOIN runs r LEFT JOIN subs u ON u.run_id = r.run_id AND u.id = s.id
),
keys AS (SELECT DISTINCT id, pert, gene FROM gene_pairs WHERE usage IN ('Public', 'Private')),
seeds AS (SELECT CAST(s AS INTEGER) AS split_seed FROM (VALUES (0), (1), (2)) AS t(s)),
perts AS (
  SELECT split_seed, pert FROM (
    SELECT split_seed, pert, row_number() OVER (PARTITION BY split_seed ORDER BY ('0x' || substr(md5(concat_ws(':', CAST(split_seed AS VARCHAR), pert)), 1, 15))::BIGINT, pert) AS r,
           count(*) OVER (PARTITION BY split_seed) AS n
    FROM seeds CROSS JOIN (SELECT DISTINCT pert FROM keys))
  WHERE r <= floor(n * CAST(0.25 AS DOUBLE))
),
genes AS (
  SELECT split_seed, gene FROM (
    SELECT split_seed, gene, row_number() OVER (PARTITION BY split_seed ORDER BY ('0x' || substr(md5(concat_ws(':', CAST(split_seed AS VARCHAR), gene)), 1, 15))::BIGINT, gene) AS r,
           count(*) OVER (PARTITION BY split_seed) AS n
    FROM seeds CROSS JOIN (SELECT DISTINCT gene FROM keys))
  WHERE r <= floor(n * CAST(0.3 AS DOUBLE))
),
eval_ids AS (SELECT DISTINCT p.split_seed, k.id FROM keys k JOIN perts p USING (pert) JOIN genes g ON g.gene = k.gene AND g.split_seed = p.split_seed),
tasks AS (
  SELECT run_id, e.split_seed AS usage, a.id, 'de' AS task, label <> 'none' AS target, prediction_up + prediction_down AS score
  FROM aligned a JOIN eval_ids e USING (id) WHERE matched AND label IN ('up', 'down', 'none')
  UNION ALL
  SELECT run_id, e.split_seed, a.id, 'dir', label = 'up',
         prediction_up / CASE WHEN prediction_up + prediction_down = 0 THEN 1.0 ELSE prediction_up + prediction_down END
  FROM aligned a JOIN eval_ids e USING (id) WHERE matched AND label IN ('up', 'down')
),
per_score AS (
  SELECT run_id, usage, task, score, count(*) FILTER (WHERE target) AS p, count(*) FILTER (WHERE NOT target) AS n
  FROM tasks GROUP BY ALL
),
ranked AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id, usage, task ORDER BY score NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
),
auc AS (
  SELECT run_id, usage, task, sum(p) AS positives, sum(n) AS negatives,
         CASE WHEN sum(p) > 0 AND sum(n) > 0
              THEN CAST(sum(CAST(p AS HUGEINT) * (2 * CAST(below AS HUGEINT) + n)) AS DOUBLE)
                   / (CAST(sum(p) AS DOUBLE) * CAST(sum(n) AS DOUBLE) * 2.0) END AS auroc
  FROM ranked GROUP BY run_id, usage, task
),
wide AS (
  SELECT run_id, usage AS split_seed, max(auroc) FILTER (WHERE task = 'de') AS de_auroc,
         max(auroc) FILTER (WHERE task = 'dir') AS dir_auroc
  FROM auc GROUP BY run_id, usage
),
scored AS (SELECT *, (de_auroc + dir_auroc) / 2 AS score FROM wide WHERE de_auroc IS NOT NULL AND dir_auroc IS NOT NULL),
long AS (
  SELECT run_id, 'de_auroc' AS metric, de_auroc AS value FROM scored
  UNION ALL SELECT run_id, 'dir_auroc', dir_auroc FROM scored
  UNION ALL SELECT run_id, 'score', score FROM scored
),
stats AS (SELECT run_id, metric, count(*) AS splits, avg(value) AS mean, stddev_samp(value) AS sd FROM long GROUP BY ALL),
grid AS (SELECT run_id, metric FROM runs CROSS JOIN (VALUES ('de_auroc'), ('dir_auroc'), ('score')) AS m(metric))
SELECT g.run_id, g.metric, CAST(coalesce(s.splits, 0) AS BIGINT) AS splits, s.mean,
       CASE WHEN s.splits >= 2 THEN s.sd END AS stddev
FROM grid g LEFT JOIN stats s USING (run_id, metric)
