-- Largest prompt tokens, tool calls and tool count per run against its track's limits.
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
)
SELECT * FROM budgets
