SELECT crs_dep_time, crs_dep_time_f
FROM timed_delivered
WHERE starts_with(file_name, '2024-04')
