SELECT o_custkey, o_orderkey, o_totalprice,
       CAST(strftime(o_orderdate, '%Y%m%d') AS INTEGER) AS date_id,
       if(c_name IS NULL, NULL, '********') AS c_name, c_mktsegment
FROM orders LEFT JOIN customer ON c_custkey = o_custkey
WHERE o_custkey IS NOT NULL
QUALIFY o_orderkey = max(o_orderkey) OVER (PARTITION BY o_custkey)
    AND o_orderstatus IS DISTINCT FROM 'P'
