-- Labelled pair rows held back by the ingest: their own fault, a faulty row under the same id, or
-- rows of one id that disagree.
WITH rows AS (
  SELECT DISTINCT id, pert, gene, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, usage FROM gene_pairs
),
flagged AS (
  SELECT *, CASE WHEN label IS NULL OR label NOT IN ('up', 'down', 'none') THEN 'invalid_label'
                 WHEN id <> pert || '_' || gene THEN 'bad_id' END AS reason
  FROM rows
),
per_id AS (SELECT id, count(*) AS versions, count(reason) AS bad FROM flagged GROUP BY id)
SELECT f.id, f.pert, f.gene, f.label, f.usage,
       coalesce(f.reason, CASE WHEN p.bad > 0 THEN 'id_quarantined' END,
                CASE WHEN p.versions > 1 THEN 'conflicting' END) AS reason
FROM flagged f JOIN per_id p USING (id)
WHERE f.reason IS NOT NULL OR p.bad > 0 OR p.versions > 1
