-- Every solution row of every run, with that run's rows for the id.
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
)
SELECT * FROM aligned
