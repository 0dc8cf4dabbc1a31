WITH marked AS (
    SELECT *, (continues AND inbound_delay >= 15 AND dep_delay >= 15) IS TRUE AS inherits
    FROM flown_legs
), heirs AS (
    SELECT *, max(leg_no) FILTER (NOT inherits) OVER (
        PARTITION BY tail_num, fl_date ORDER BY leg_no
    ) AS root_no
    FROM marked
    QUALIFY inherits
)
SELECT root.tail_num, root.fl_date, root.leg_no::INT AS leg_no, root.airline_id, root.fl_num,
    root.origin_airport_id, root.arr_delay AS root_arr_delay, count(*)::INT AS knock_on_legs,
    sum(heirs.dep_delay)::BIGINT AS knock_on_minutes
FROM marked root
JOIN heirs ON (heirs.tail_num, heirs.fl_date, heirs.root_no)
    = (root.tail_num, root.fl_date, root.leg_no)
GROUP BY ALL
