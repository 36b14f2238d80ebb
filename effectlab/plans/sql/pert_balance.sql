-- Rows, label counts and mover-cap breaks per usage and pert.
WITH rows AS (
  SELECT DISTINCT id, pert, gene, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, usage FROM gene_pairs
),
per AS (
  SELECT usage, upper(regexp_replace(pert, '^\s+|\s+$', '', 'g')) AS pert, count(*) AS rows,
         count(*) FILTER (WHERE label = 'up') AS up, count(*) FILTER (WHERE label = 'down') AS down,
         count(*) FILTER (WHERE label = 'none') AS "none",
         count(*) FILTER (WHERE label IS NULL OR label NOT IN ('up', 'down', 'none')) AS invalid
  FROM rows GROUP BY 1, 2
)
SELECT usage, pert, rows, up + down AS movers, up, down, "none", invalid, up + down > 9 AS over_mover_cap FROM per
