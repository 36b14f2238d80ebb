-- Latest good measurement per (screen_id, pert, gene) with its number of good versions.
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
