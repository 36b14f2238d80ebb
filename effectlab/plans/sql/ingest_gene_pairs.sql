-- Labelled pairs whose id has no quarantined and no conflicting row, labels normalised.
WITH rows AS (
  SELECT DISTINCT id, pert, gene, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, usage FROM gene_pairs
),
flagged AS (
  SELECT *, CASE WHEN label IS NULL OR label NOT IN ('up', 'down', 'none') THEN 'invalid_label'
                 WHEN id <> pert || '_' || gene THEN 'bad_id' END AS reason
  FROM rows
),
per_id AS (SELECT id, count(*) AS versions, count(reason) AS bad FROM flagged GROUP BY id)
SELECT f.id, f.pert, f.gene, f.label, f.usage
FROM flagged f JOIN per_id p USING (id) WHERE p.bad = 0 AND p.versions = 1
