-- Up to nine movers per eligible pert, lowest FDR first, then gene.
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
pairs AS (
  SELECT pert || '_' || gene AS id, pert, gene, fdr, log2fc,
         CASE WHEN fdr < 0.05 AND log2fc >= log2(1.5) THEN 'up'
              WHEN fdr < 0.05 AND log2fc <= -log2(1.5) THEN 'down' ELSE 'none' END AS label
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY pert, gene ORDER BY measured_at DESC, loaded_at DESC, effect_id DESC) = 1
),
eligible AS (SELECT pert FROM pairs GROUP BY pert HAVING count(*) FILTER (WHERE label IN ('up', 'down')) >= 9)
SELECT id, pert, gene, label, fdr, log2fc,
       CAST(row_number() OVER (PARTITION BY pert ORDER BY fdr, gene) AS INTEGER) AS rank
FROM pairs WHERE label IN ('up', 'down') AND pert IN (SELECT pert FROM eligible)
QUALIFY rank <= 9
