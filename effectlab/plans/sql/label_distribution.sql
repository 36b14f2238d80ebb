-- Label counts and shares per usage, mover share and up share among movers.
WITH rows AS (
  SELECT DISTINCT id, pert, gene, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, usage FROM gene_pairs
),
totals AS (
  SELECT usage, count(*) AS t, count(*) FILTER (WHERE label IN ('up', 'down')) AS m,
         count(*) FILTER (WHERE label = 'up') AS u
  FROM rows GROUP BY usage
)
SELECT r.usage, r.label, count(*) AS n, count(*) / any_value(t.t) AS share,
       any_value(t.m) / any_value(t.t) AS mover_share,
       CASE WHEN any_value(t.m) > 0 THEN any_value(t.u) / any_value(t.m) END AS up_share_of_movers
FROM rows r JOIN totals t USING (usage) GROUP BY r.usage, r.label
