-- Every distinct effect row that cannot be used, keys normalised, with the first rule it breaks.
WITH rows AS (
  SELECT effect_id, screen_id,
         upper(regexp_replace(pert, '^\s+|\s+$', '', 'g')) AS pert,
         upper(regexp_replace(gene, '^\s+|\s+$', '', 'g')) AS gene,
         log2fc, fdr, base_mean, measured_at, loaded_at,
         CASE WHEN gene IS NULL OR regexp_replace(gene, '^\s+|\s+$', '', 'g') = '' THEN 'missing_gene'
              WHEN fdr IS NULL OR isnan(fdr) OR fdr < 0 OR fdr > 1 THEN 'bad_fdr'
              WHEN log2fc IS NULL OR isnan(log2fc) THEN 'bad_log2fc' END AS reason
  FROM screen_effects
)
SELECT DISTINCT * FROM rows WHERE reason IS NOT NULL
