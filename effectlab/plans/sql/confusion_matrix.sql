-- Decided labels counted per run and true label.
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
decided AS (
  SELECT run_id, label,
         CASE WHEN prediction_up + prediction_down < 0.5 THEN 'none'
              WHEN prediction_up >= prediction_down THEN 'up' ELSE 'down' END AS pred
  FROM aligned WHERE matched AND label IN ('up', 'down', 'none')
)
SELECT run_id, label, count(*) FILTER (WHERE pred = 'up') AS pred_up, count(*) FILTER (WHERE pred = 'down') AS pred_down,
       count(*) FILTER (WHERE pred = 'none') AS pred_none, count(*) AS total
FROM decided GROUP BY run_id, label
