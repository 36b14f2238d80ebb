-- Training rows split into dev (neither key held out) and eval (both held out), seed 0.
WITH rows AS (SELECT DISTINCT id, pert, gene, label FROM gene_pairs WHERE usage = 'Train'),
perts AS (
  SELECT pert, row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws(':', '0', pert)), 1, 15))::BIGINT, pert) AS r, count(*) OVER () AS n
  FROM (SELECT DISTINCT pert FROM rows)
),
genes AS (
  SELECT gene, row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws(':', '0', gene)), 1, 15))::BIGINT, gene) AS r, count(*) OVER () AS n
  FROM (SELECT DISTINCT gene FROM rows)
),
held AS (
  SELECT rows.*, p.r <= floor(p.n * CAST(0.25 AS DOUBLE)) AS hp, g.r <= floor(g.n * CAST(0.3 AS DOUBLE)) AS hg
  FROM rows JOIN perts p USING (pert) JOIN genes g USING (gene)
)
SELECT id, pert, gene, label, CASE WHEN hp AND hg THEN 'eval' ELSE 'dev' END AS split
FROM held WHERE (hp AND hg) OR (NOT hp AND NOT hg)
