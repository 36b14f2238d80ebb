-- Per screen: how often its labels agree with the most frequent label of the other screens that measured the same pairs.
WITH kept AS (
WITH once AS (
  SELECT * FROM screen_effects QUALIFY row_number() OVER (PARTITION BY effect_id ORDER BY loaded_at) = 1
),
good AS (
  SELECT effect_id, screen_id,
         upper(regexp_replace(pert, '^\s+|\s+$', '', 'g')) AS pert,
         upper(regexp_replace(gene, '^\s+|\s+$', '', 'g')) AS gene,
         log2fc, fdr, base_mean, measured_at, loaded_at
  FROM once
  WHERE gene IS NOT NULL AND regexp_replace(gene, '^\s+|\s+$', '', 'g') <> ''
    AND fdr IS NOT NULL AND NOT isnan(fdr) AND fdr >= 0 AND fdr <= 1
    AND log2fc IS NOT NULL AND NOT isnan(log2fc)
),
versions AS (SELECT screen_id, pert, gene, count(*) AS n_versions FROM good GROUP BY ALL)
SELECT g.effect_id, g.screen_id, g.pert, g.gene, g.log2fc, g.fdr, g.base_mean, g.measured_at, g.loaded_at,
       v.n_versions
FROM good g JOIN versions v USING (screen_id, pert, gene)
QUALIFY row_number() OVER (PARTITION BY g.screen_id, g.pert, g.gene
                           ORDER BY g.measured_at DESC, g.loaded_at DESC, g.effect_id DESC) = 1
),
labelled AS (
  SELECT screen_id, pert, gene, CASE WHEN fdr < 0.05 AND log2fc >= log2(1.5) THEN 'up'
                                     WHEN fdr < 0.05 AND log2fc <= -log2(1.5) THEN 'down' ELSE 'none' END AS label
  FROM kept
),
votes AS (
  SELECT a.screen_id, a.pert, a.gene, a.label, count(b.screen_id) AS others, count(*) FILTER (WHERE b.label = 'up') AS u,
         count(*) FILTER (WHERE b.label = 'down') AS d, count(*) FILTER (WHERE b.label = 'none') AS n
  FROM labelled a LEFT JOIN labelled b ON a.pert = b.pert AND a.gene = b.gene AND a.screen_id <> b.screen_id
  GROUP BY ALL
),
judged AS (
  SELECT *, CASE WHEN u > d AND u > n THEN 'up' WHEN d > u AND d > n THEN 'down' WHEN n > u AND n > d THEN 'none' END AS verdict FROM votes
)
SELECT screen_id, count(*) AS rows, count(*) FILTER (WHERE others > 0) AS shared, count(verdict) AS compared,
       count(*) FILTER (WHERE label = verdict) AS agreeing,
       count(*) FILTER (WHERE (label = 'up' AND verdict = 'down') OR (label = 'down' AND verdict = 'up')) AS reversed,
       CASE WHEN count(verdict) > 0 THEN count(*) FILTER (WHERE label = verdict) / count(verdict) END AS agreement
FROM judged GROUP BY screen_id
