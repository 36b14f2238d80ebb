-- Each distinct gene of the pairs (trimmed, upper-cased) with the first stored annotation entry of the
-- same symbol: name, summary, up to 8 distinct process terms in ascending order, the first 5 pathways
-- (name, else id, else '?'). A single-file scan keeps stored order, so row_number() OVER () is it.
WITH genes AS (
  SELECT DISTINCT upper(regexp_replace(gene, '^\s+|\s+$', '', 'g')) AS gene FROM gene_pairs
),
ann AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS gene, name, summary, go_bp, kegg,
         row_number() OVER () AS stored_order
  FROM gene_annotations
),
first_ann AS (
  SELECT * FROM ann QUALIFY row_number() OVER (PARTITION BY gene ORDER BY stored_order) = 1
)
SELECT g.gene, f.gene IS NOT NULL AS found, f.name, f.summary,
       coalesce(list_slice(list_sort(list_distinct(list_filter(list_transform(f.go_bp, lambda t: t.term),
                                                               lambda t: t IS NOT NULL))), 1, 8),
                []::VARCHAR[]) AS terms,
       coalesce(list_transform(list_slice(f.kegg, 1, 5), lambda p: coalesce(p.name, p.id, '?')),
                []::VARCHAR[]) AS pathways
FROM genes g LEFT JOIN first_ann f USING (gene)
