WITH RECURSIVE enabled_nodes AS (FROM model_nodes WHERE coalesce(enabled, true)),
edges AS (SELECT node_id, unnest(depends_on) AS target FROM enabled_nodes),
reached(node_id, distance, nearest_root) USING KEY (node_id) AS (
    SELECT node_id, 0, node_id FROM enabled_nodes WHERE list_contains(tags, 'pii')
    UNION ALL
    SELECT edges.node_id, min(distance) + 1, min(nearest_root)
    FROM reached JOIN edges ON edges.target = reached.node_id
    WHERE edges.node_id NOT IN (SELECT node_id FROM recurring.reached)
    GROUP BY edges.node_id
)
SELECT * FROM reached
