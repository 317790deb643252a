WITH counts AS (
    SELECT l_orderkey, l_suppkey, count(DISTINCT l_partkey) AS parts,
           sum(count(DISTINCT l_partkey)) OVER (PARTITION BY l_orderkey) AS order_parts
    FROM lineitem WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL GROUP BY l_orderkey, l_suppkey
)
SELECT a.l_suppkey AS src, b.l_suppkey AS dst, count(*) AS shared_groups,
       sum(least(a.parts, b.parts))::BIGINT AS overlap, sum(a.parts * b.parts / a.order_parts) AS mixing
FROM counts a JOIN counts b USING (l_orderkey) WHERE a.l_suppkey < b.l_suppkey GROUP BY ALL
