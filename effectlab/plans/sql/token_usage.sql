-- Tokens of each coordinator run and of its specialist runs.
WITH kids AS (SELECT parent_trace_id AS trace_id, sum(coalesce(tokens, 0)) AS t FROM agent_traces
              WHERE parent_trace_id IS NOT NULL GROUP BY parent_trace_id)
SELECT c.trace_id, c.run_id, c.id, coalesce(c.tokens, 0) AS coordinator_tokens, CAST(coalesce(k.t, 0) AS BIGINT) AS sub_agent_tokens,
       coalesce(c.tokens, 0) + CAST(coalesce(k.t, 0) AS BIGINT) AS tokens_used
FROM agent_traces c LEFT JOIN kids k USING (trace_id) WHERE c.agent = 'coordinator'
