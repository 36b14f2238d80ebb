-- Rows, distinct perts and genes, possible pairs and density per usage and overall.
WITH rows AS (SELECT DISTINCT * FROM gene_pairs),
tagged AS (SELECT usage, pert, gene FROM rows UNION ALL SELECT 'all', pert, gene FROM rows)
SELECT usage, count(*) AS rows, count(DISTINCT pert) AS perts, count(DISTINCT gene) AS genes,
       count(DISTINCT pert) * count(DISTINCT gene) AS possible_pairs,
       count(*) / (count(DISTINCT pert) * count(DISTINCT gene)) AS density
FROM tagged GROUP BY usage
