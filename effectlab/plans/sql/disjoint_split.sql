-- Labelled pairs in pert pools 80/10/10 and gene pools 60/20/20 (seed 42); pairs whose pools agree.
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
  SELECT pert || '_' || gene AS id, pert, gene,
         CASE WHEN fdr < 0.05 AND log2fc >= log2(1.5) THEN 'up'
              WHEN fdr < 0.05 AND log2fc <= -log2(1.5) THEN 'down' ELSE 'none' END AS label
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY pert, gene ORDER BY measured_at DESC, loaded_at DESC, effect_id DESC) = 1
),
perts AS (
  SELECT pert, row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws(':', '42', pert)), 1, 15))::BIGINT, pert) AS r,
         floor(count(*) OVER () * CAST(0.1 AS DOUBLE)) AS nv, floor(count(*) OVER () * CAST(0.1 AS DOUBLE)) AS nt
  FROM (SELECT DISTINCT pert FROM pairs)
),
genes AS (
  SELECT gene, row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws(':', '42', gene)), 1, 15))::BIGINT, gene) AS r,
         floor(count(*) OVER () * CAST(0.2 AS DOUBLE)) AS nv, floor(count(*) OVER () * CAST(0.2 AS DOUBLE)) AS nt
  FROM (SELECT DISTINCT gene FROM pairs)
),
pools AS (
  SELECT p.*,
         CASE WHEN pp.r <= pp.nv THEN 'val' WHEN pp.r <= pp.nv + pp.nt THEN 'test' ELSE 'train' END AS ppool,
         CASE WHEN gp.r <= gp.nv THEN 'val' WHEN gp.r <= gp.nv + gp.nt THEN 'test' ELSE 'train' END AS gpool
  FROM pairs p JOIN perts pp USING (pert) JOIN genes gp USING (gene)
)
SELECT id, pert, gene, label, ppool AS split FROM pools WHERE ppool = gpool
