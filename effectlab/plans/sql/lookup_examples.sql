-- Training rows sharing each test question's pert, gene or both; a 'none' row when nothing matches.
WITH probes AS (
  SELECT id AS probe_id,
         nullif(upper(regexp_replace(min({'pert': pert, 'gene': gene}).pert, '^\s+|\s+$', '', 'g')), '') AS pp,
         nullif(upper(regexp_replace(min({'pert': pert, 'gene': gene}).gene, '^\s+|\s+$', '', 'g')), '') AS pg
  FROM gene_pairs WHERE usage IN ('Public', 'Private') GROUP BY id
),
ex AS (
  SELECT id AS example_id, pert AS example_pert, gene AS example_gene, label AS example_label,
         nullif(upper(regexp_replace(pert, '^\s+|\s+$', '', 'g')), '') AS ep,
         nullif(upper(regexp_replace(gene, '^\s+|\s+$', '', 'g')), '') AS eg
  FROM (SELECT DISTINCT id, pert, gene, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label
        FROM gene_pairs WHERE usage = 'Train')
),
matched AS (
  SELECT probe_id, CASE WHEN p.pg = e.eg THEN 'both' ELSE 'pert' END AS match_kind, example_id, example_pert,
         example_gene, example_label
  FROM probes p JOIN ex e ON p.pp = e.ep
  UNION ALL
  SELECT probe_id, 'gene', example_id, example_pert, example_gene, example_label
  FROM probes p JOIN ex e ON p.pg = e.eg WHERE p.pp IS DISTINCT FROM e.ep OR p.pp IS NULL
)
SELECT * FROM matched
UNION ALL
SELECT probe_id, 'none', NULL, NULL, NULL, NULL FROM probes WHERE probe_id NOT IN (SELECT probe_id FROM matched)
