-- Number of violations of each check for every submitted run.
WITH sol AS (
  SELECT DISTINCT id, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, usage
  FROM gene_pairs WHERE usage IN ('Public', 'Private')
),
subs AS (SELECT * FROM submission_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
sol_ids AS (SELECT DISTINCT id FROM sol),
flagged AS (SELECT s.*, s.id IN (SELECT id FROM sol_ids) AS in_sol FROM subs s),
per_run AS (
  SELECT run_id, max(track) AS track, count(*) AS rows_, count(DISTINCT id) AS ids,
         count(DISTINCT id) FILTER (WHERE NOT in_sol) AS extra_id,
         count(DISTINCT id) FILTER (WHERE in_sol) AS matched_ids,
         count(*) FILTER (WHERE in_sol AND (prediction_up IS NULL OR prediction_down IS NULL)) AS null_prediction,
         count(*) FILTER (WHERE in_sol AND (isnan(prediction_up) OR isinf(prediction_up)
                                            OR isnan(prediction_down) OR isinf(prediction_down))) AS nonfinite_prediction,
         count(*) FILTER (WHERE track = 'A' AND NOT (
             coalesce(list_contains(list_transform(seed_predictions, lambda x: x.seed), 42), false)
             AND coalesce(list_contains(list_transform(seed_predictions, lambda x: x.seed), 43), false)
             AND coalesce(list_contains(list_transform(seed_predictions, lambda x: x.seed), 44), false))) AS missing_seed
  FROM flagged GROUP BY run_id
),
aligned AS (
  SELECT u.run_id, s.label, u.prediction_up, u.prediction_down
  FROM sol s JOIN subs u ON u.id = s.id WHERE s.label IN ('up', 'down', 'none')
),
classes AS (
  SELECT run_id, count(DISTINCT label <> 'none') AS de,
         count(DISTINCT label = 'up') FILTER (WHERE label IN ('up', 'down')) AS dir
  FROM aligned GROUP BY run_id
),
wide AS (
  SELECT p.*, coalesce(c.de, 0) AS de, coalesce(c.dir, 0) AS dir,
         (SELECT count(*) FROM sol_ids) AS sol_ids,
         (SELECT count(*) FROM sol WHERE label IS NULL OR label NOT IN ('up', 'down', 'none')) AS invalid_label
  FROM per_run p LEFT JOIN classes c USING (run_id)
),
checks AS (
  SELECT run_id, 'missing_id' AS "check", sol_ids - matched_ids AS n FROM wide
  UNION ALL SELECT run_id, 'extra_id', extra_id FROM wide
  UNION ALL SELECT run_id, 'duplicate_id', rows_ - ids FROM wide
  UNION ALL SELECT run_id, 'null_prediction', null_prediction FROM wide
  UNION ALL SELECT run_id, 'nonfinite_prediction', nonfinite_prediction FROM wide
  UNION ALL SELECT run_id, 'missing_seed', missing_seed FROM wide
  UNION ALL SELECT run_id, 'invalid_label', invalid_label FROM wide
  UNION ALL SELECT run_id, 'one_class_de', CASE WHEN de < 2 THEN 1 ELSE 0 END FROM wide
  UNION ALL SELECT run_id, 'one_class_dir', CASE WHEN dir < 2 THEN 1 ELSE 0 END FROM wide
)
SELECT run_id, "check", CAST(n AS BIGINT) AS n, n = 0 AS passed FROM checks
