-- Exact AUROC per run, usage and task (Mann-Whitney with ties counting half).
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
tasks AS (
  SELECT run_id, usage, id, 'de' AS task, label <> 'none' AS target, prediction_up + prediction_down AS score
  FROM aligned WHERE matched AND label IN ('up', 'down', 'none')
  UNION ALL
  SELECT run_id, usage, id, 'dir', label = 'up',
         prediction_up / CASE WHEN prediction_up + prediction_down = 0 THEN 1.0 ELSE prediction_up + prediction_down END
  FROM aligned WHERE matched AND label IN ('up', 'down')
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
)
SELECT run_id, usage, task, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives, auroc
FROM auc
