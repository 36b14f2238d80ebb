-- Tool calls of each coordinator run, of its specialists, in total, and distinct tool names.
WITH named AS (
  SELECT trace_id, parent_trace_id, agent, run_id, id,
         len(list_filter(map_keys(trajectory), lambda k: starts_with(k, 'tool_name_'))) AS calls,
         list_transform(list_filter(map_keys(trajectory), lambda k: regexp_matches(k, '^tool_name_[0-9]+$')),
                        lambda k: trajectory[k]) AS tools
  FROM agent_traces
),
kids AS (SELECT parent_trace_id AS trace_id, sum(calls) AS calls, flatten(list(tools)) AS tools FROM named
         WHERE parent_trace_id IS NOT NULL GROUP BY parent_trace_id)
SELECT c.trace_id, c.run_id, c.id, CAST(c.calls AS BIGINT) AS coordinator_calls,
       CAST(coalesce(k.calls, 0) AS BIGINT) AS sub_agent_calls, CAST(c.calls + coalesce(k.calls, 0) AS BIGINT) AS total_calls,
       CAST(len(list_filter(list_distinct(list_concat(c.tools, coalesce(k.tools, []))), lambda t: t IS NOT NULL)) AS BIGINT)
         AS distinct_tools
FROM named c LEFT JOIN kids k USING (trace_id) WHERE c.agent = 'coordinator'
