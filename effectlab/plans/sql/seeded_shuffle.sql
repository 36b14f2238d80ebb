-- Test questions in the order of a seeded md5 hash of their content.
WITH rows AS (SELECT DISTINCT id, pert, gene, usage FROM gene_pairs WHERE usage IN ('Public', 'Private'))
SELECT id, pert, gene, usage,
       row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws(':', '42', id, pert, gene, usage)), 1, 15))::BIGINT,
                          id, pert, gene, usage) AS position
FROM rows
