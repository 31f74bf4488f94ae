select r_name as region, n_name as nation, count(*) as line_count, count(distinct o_orderkey) as order_count,
    count(distinct c_custkey) as customer_count, sum(l_extendedprice) as total_price
from lineitem
join orders on l_orderkey = o_orderkey
join customer on o_custkey = c_custkey
join nation on c_nationkey = n_nationkey
join region on n_regionkey = r_regionkey
group by r_name, n_name
