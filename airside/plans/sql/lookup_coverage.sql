WITH used AS (
    SELECT column_name, code, count(*) AS flight_count
    FROM (
        SELECT
            unnest(['day_of_week', 'month', 'quarter', 'airline_id', 'origin_airport_id',
                'dest_airport_id']) AS column_name,
            unnest([day_of_week, month, quarter, airline_id, origin_airport_id, dest_airport_id])
                AS code
        FROM flights
    )
    GROUP BY column_name, code
), listed AS (
    SELECT 'day_of_week' AS column_name, code, description FROM weekday_codes
    UNION ALL SELECT 'month', code, description FROM month_codes
    UNION ALL SELECT 'quarter', code, description FROM quarter_codes
    UNION ALL SELECT 'airline_id', code, description FROM airline_codes
    UNION ALL SELECT 'origin_airport_id', code, description FROM airport_codes
    UNION ALL SELECT 'dest_airport_id', code, description FROM airport_codes
)
SELECT
    column_name,
    code,
    CASE
        WHEN code IS NULL THEN 'missing'
        WHEN description IS NULL THEN 'unlisted'
        WHEN used.flight_count IS NULL THEN 'unused'
        ELSE 'matched'
    END AS coverage,
    coalesce(used.flight_count, 0) AS flight_count
FROM used FULL JOIN listed USING (column_name, code)
