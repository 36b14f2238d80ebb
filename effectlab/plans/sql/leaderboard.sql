-- Valid runs of the Private part ranked by score, with their token and tool-call sums.
WITH sol AS (
  SELECT DISTINCT id, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, usage
  FROM gene_pairs WHERE usage IN ('Public', 'Private')
),
subs AS (SELECT * FROM submission_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
runs AS (SELECT DISTINCT run_id FROM subs),
aligned AS (
  SELECT r.run_id, s.id, s.label, s.usage, u.row_id, u.prediction_up, u.prediction_down,
         u.row_id IS NOT NULL AS matched
  FROM sol s CROSS JOIN runs r LEFT JOIN subs u ON u.run_id = r.run_id AND u.id = s.id
),
tasks AS (
  SELECT run_id, usage, id, 'de' AS task, label <> 'none' AS target, prediction_up + prediction_down AS score
  FROM aligned WHERE matched AND label IN ('up', 'down', 'none')
  UNION ALL
  SELECT run_id, usage, id, 'dir', label = 'up',
         prediction_up / CASE WHEN prediction_up + prediction_down = 0 THEN 1.0 ELSE prediction_up + prediction_down END
  FROM aligned WHERE matched AND label IN ('up', 'down')
),
per_score AS (
  SELECT run_id, usage, task, score, count(*) FILTER (WHERE target) AS p, count(*) FILTER (WHERE NOT target) AS n
  FROM tasks GROUP BY ALL
),
ranked AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id, usage, task ORDER BY score NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
),
auc AS (
  SELECT run_id, usage, task, sum(p) AS positives, sum(n) AS negatives,
         CASE WHEN sum(p) > 0 AND sum(n) > 0
              THEN CAST(sum(CAST(p AS HUGEINT) * (2 * CAST(below AS HUGEINT) + n)) AS DOUBLE)
                   / (CAST(sum(p) AS DOUBLE) * CAST(sum(n) AS DOUBLE) * 2.0) END AS auroc
  FROM ranked GROUP BY run_id, usage, task
),
counted AS (
  SELECT run_id, track, id,
         coalesce(CASE WHEN regexp_matches(regexp_replace(prompt_tokens, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                       THEN TRY_CAST(regexp_replace(prompt_tokens, '^\s+|\s+$', '', 'g') AS BIGINT) END, 0) AS pt,
         coalesce(CASE WHEN regexp_matches(regexp_replace(num_tool_calls, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                       THEN TRY_CAST(regexp_replace(num_tool_calls, '^\s+|\s+$', '', 'g') AS BIGINT) END, 0) AS calls,
         coalesce(CASE WHEN regexp_matches(regexp_replace(num_distinct_tools, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                       THEN TRY_CAST(regexp_replace(num_distinct_tools, '^\s+|\s+$', '', 'g') AS BIGINT) END, 0) AS tools
  FROM subs WHERE id IN (SELECT id FROM sol)
),
run_tracks AS (SELECT run_id, max(track) AS track FROM subs GROUP BY run_id),
maxima AS (SELECT run_id, max(pt) AS mp, max(calls) AS mc, max(tools) AS mt FROM counted GROUP BY run_id),
over AS (
  SELECT run_id, list_sort(list(id)) AS first_over_calls FROM (
    SELECT run_id, id FROM (SELECT DISTINCT run_id, id FROM counted WHERE track = 'B' AND calls > 250)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY id) <= 5
  ) GROUP BY run_id
),
budgets AS (
  SELECT r.run_id, r.track, coalesce(mp, 0) AS max_prompt_tokens, coalesce(mc, 0) AS max_tool_calls,
         coalesce(mt, 0) AS max_distinct_tools,
         CASE r.track WHEN 'A' THEN coalesce(mp, 0) <= 4096 WHEN 'B' THEN coalesce(mp, 0) <= 16384 ELSE true END AS prompt_ok,
         CASE r.track WHEN 'B' THEN coalesce(mc, 0) <= 250 ELSE true END AS calls_ok,
         CASE r.track WHEN 'B' THEN coalesce(mt, 0) <= 100 ELSE true END AS tools_ok,
         coalesce(first_over_calls, []) AS first_over_calls
  FROM run_tracks r LEFT JOIN maxima USING (run_id) LEFT JOIN over USING (run_id)
),
parts AS (
  SELECT run_id, usage, count(*) FILTER (WHERE NOT matched) AS unmatched,
         count(*) FILTER (WHERE matched AND (prediction_up IS NULL OR prediction_down IS NULL)) AS nulls,
         count(*) FILTER (WHERE matched AND (isnan(prediction_up) OR isnan(prediction_down)
                          OR isinf(prediction_up) OR isinf(prediction_down))) AS nonfinite
  FROM aligned GROUP BY run_id, usage
),
scores AS (
  SELECT run_id, usage, max(auroc) FILTER (WHERE task = 'de') AS de, max(auroc) FILTER (WHERE task = 'dir') AS dir
  FROM auc GROUP BY run_id, usage
),
checked AS (
  SELECT p.run_id, p.usage, s.de, s.dir,
         CASE WHEN NOT coalesce(b.prompt_ok AND b.calls_ok AND b.tools_ok, true) THEN 'over_budget'
              WHEN p.unmatched > 0 THEN 'missing_id'
              WHEN p.nulls > 0 THEN 'null_prediction'
              WHEN p.nonfinite > 0 THEN 'nonfinite_prediction'
              WHEN s.de IS NULL THEN 'one_class_de'
              WHEN s.dir IS NULL THEN 'one_class_dir' END AS error
  FROM parts p LEFT JOIN budgets b USING (run_id) LEFT JOIN scores s USING (run_id, usage)
),
scored AS (
  SELECT run_id, usage, CASE WHEN error IS NULL THEN de END AS de_auroc, CASE WHEN error IS NULL THEN dir END AS dir_auroc,
       CASE WHEN error IS NULL THEN (de + dir) / 2 END AS score, error IS NULL AS valid, error
FROM checked
),
sums AS (
  SELECT run_id, max(track) AS track, sum(calls) AS tool_calls,
         sum(coalesce(CASE WHEN regexp_matches(regexp_replace(tokens_used, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                           THEN TRY_CAST(regexp_replace(tokens_used, '^\s+|\s+$', '', 'g') AS BIGINT) END, 0)) AS tokens_used
  FROM (SELECT c.*, s.tokens_used FROM counted c JOIN subs s USING (run_id, id)
        QUALIFY row_number() OVER (PARTITION BY s.row_id) = 1)
  GROUP BY run_id
)
SELECT s.run_id, u.track, s.score, CAST(rank() OVER (ORDER BY s.score DESC) AS INTEGER) AS rank,
       CAST(coalesce(u.tokens_used, 0) AS BIGINT) AS tokens_used, CAST(coalesce(u.tool_calls, 0) AS BIGINT) AS tool_calls
FROM scored s LEFT JOIN sums u USING (run_id)
WHERE s.usage = 'Private' AND s.valid
