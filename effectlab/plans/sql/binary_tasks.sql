-- DE rows for every matched, validly labelled row; DIR rows for movers.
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
)
SELECT * FROM tasks
