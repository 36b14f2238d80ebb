-- Every distinct measurement labelled by FDR < 0.05 and |log2FC| >= log2(1.5).
WITH once AS (
  SELECT * FROM screen_effects QUALIFY row_number() OVER (PARTITION BY effect_id ORDER BY loaded_at) = 1
)
SELECT effect_id, screen_id,
       upper(regexp_replace(pert, '^\s+|\s+$', '', 'g')) AS pert,
       upper(regexp_replace(gene, '^\s+|\s+$', '', 'g')) AS gene,
       log2fc, fdr,
       CASE WHEN fdr IS NULL OR log2fc IS NULL OR isnan(log2fc) THEN NULL
            WHEN fdr < 0.05 AND log2fc >= log2(1.5) THEN 'up'
            WHEN fdr < 0.05 AND log2fc <= -log2(1.5) THEN 'down'
            ELSE 'none' END AS label
FROM once
