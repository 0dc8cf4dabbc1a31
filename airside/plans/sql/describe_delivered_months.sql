WITH scoped AS (
    SELECT left(file_name, 7) AS delivery, * FROM timed_delivered
    UNION ALL
    SELECT 'all', * FROM timed_delivered
), derived AS (
    SELECT delivery, COLUMNS('_f$|_total_time$|^late$|^longer_tt$')::DOUBLE FROM scoped
)
SELECT delivery, column_name, count(value) AS value_count, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM derived UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE delivery)))
GROUP BY delivery, column_name
