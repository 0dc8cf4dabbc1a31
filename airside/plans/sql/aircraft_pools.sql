WITH RECURSIVE uses AS (
    SELECT DISTINCT tail_num, airline_id, fl_num FROM flights WHERE tail_num IS NOT NULL
), links AS (
    SELECT DISTINCT a.tail_num AS one, b.tail_num AS other
    FROM uses a JOIN uses b USING (airline_id, fl_num)
), linked(tail_num, member) AS (
    SELECT DISTINCT tail_num, tail_num FROM uses
    UNION
    SELECT tail_num, other FROM linked JOIN links ON one = member
)
SELECT tail_num, min(member) AS pool_id, count(*) AS pool_size
FROM linked
GROUP BY tail_num
