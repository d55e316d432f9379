WITH failing AS (
    SELECT 'line_key_unique' AS test_name, l_orderkey FROM lineitem
    QUALIFY count(l_linenumber) OVER (PARTITION BY l_orderkey, l_linenumber) > 1
    UNION ALL
    SELECT 'order_exists', l_orderkey FROM lineitem
    WHERE l_orderkey NOT IN (SELECT o_orderkey FROM orders)
    UNION ALL
    SELECT 'shipped_after_order', l_orderkey FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE l_shipdate < o_orderdate
    UNION ALL
    SELECT 'flag_accepted', l_orderkey FROM lineitem WHERE l_returnflag NOT IN ('A', 'N', 'R')
)
SELECT test_name, l_orderkey, count(*) AS failing_rows FROM failing GROUP BY 1, 2
