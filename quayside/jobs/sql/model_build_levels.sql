WITH RECURSIVE listed AS (
    SELECT DISTINCT node_id, unnest(depends_on) AS target FROM model_nodes
),
edges AS (FROM listed WHERE target IN (SELECT node_id FROM model_nodes)),
reaches AS (
    SELECT node_id, target FROM edges
    UNION
    SELECT reaches.node_id, edges.target FROM reaches JOIN edges ON edges.node_id = reaches.target
),
stuck AS (
    SELECT node_id FROM reaches WHERE target IN (SELECT node_id FROM reaches WHERE node_id = target)
),
depths AS (
    SELECT node_id, 0 AS depth FROM model_nodes WHERE node_id NOT IN (FROM stuck)
    UNION
    SELECT edges.node_id, depth + 1
    FROM depths JOIN edges ON edges.target = depths.node_id
    WHERE edges.node_id NOT IN (FROM stuck)
)
SELECT node_id,
       (SELECT max(depth) FROM depths WHERE node_id = node.node_id) AS build_level,
       node_id IN (FROM stuck) AS blocked,
       (SELECT CAST(count(target) AS INTEGER) FROM (FROM listed EXCEPT FROM edges)
        WHERE node_id = node.node_id) AS missing_dependencies
FROM model_nodes AS node
