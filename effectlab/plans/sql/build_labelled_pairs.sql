-- One labelled row per (pert, gene) from its latest valid measurement.
WITH valid AS (
  SELECT effect_id,
         upper(regexp_replace(pert, '^\s+|\s+$', '', 'g')) AS pert,
         upper(regexp_replace(gene, '^\s+|\s+$', '', 'g')) AS gene,
         fdr, log2fc, measured_at, loaded_at
  FROM screen_effects
  WHERE gene IS NOT NULL AND regexp_replace(gene, '^\s+|\s+$', '', 'g') <> ''
    AND fdr IS NOT NULL AND NOT isnan(fdr) AND fdr >= 0 AND fdr <= 1
    AND log2fc IS NOT NULL AND NOT isnan(log2fc)
),
counts AS (SELECT pert, gene, count(DISTINCT effect_id) AS n_measurements FROM valid GROUP BY pert, gene),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY pert, gene ORDER BY measured_at DESC, loaded_at DESC, effect_id DESC) = 1
)
SELECT l.pert || '_' || l.gene AS id, l.pert, l.gene, l.fdr, l.log2fc,
       CASE WHEN l.fdr < 0.05 AND l.log2fc >= log2(1.5) THEN 'up'
            WHEN l.fdr < 0.05 AND l.log2fc <= -log2(1.5) THEN 'down' ELSE 'none' END AS label,
       l.effect_id, c.n_measurements
FROM latest l JOIN counts c USING (pert, gene)
