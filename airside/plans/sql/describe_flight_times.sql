SELECT column_name, count(value) AS value_count, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM (VALUES ('crs_dep_time_f'), ('dep_time_f'), ('crs_arr_time_f'), ('arr_time_f'),
    ('crs_total_time'), ('actual_total_time'), ('late'), ('longer_tt')) names(column_name)
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS('_f$|_total_time$|^late$|^longer_tt$')::DOUBLE FROM timed_flights)
    ON COLUMNS(*) INTO NAME column_name VALUE value
) USING (column_name)
GROUP BY column_name
