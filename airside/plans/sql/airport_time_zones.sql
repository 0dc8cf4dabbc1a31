WITH spans AS (
    SELECT origin_airport_id AS origin, dest_airport_id AS dest,
        list(crs_span ORDER BY crs_span)[(count(*) + 1) // 2] AS span
    FROM timed_flights
    WHERE crs_span IS NOT NULL AND origin_airport_id <> dest_airport_id
    GROUP BY ALL
), votes AS (
    SELECT there.dest AS airport_id,
        utc_offset_minutes + floor((there.span - back.span + 30) / 60)::BIGINT * 30 AS vote,
        count(*) AS voters
    FROM spans there
    JOIN spans back ON back.origin = there.dest AND back.dest = there.origin
    JOIN airport_codes ON code = there.origin AND utc_offset_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT airport_id, vote AS implied_offset,
    (sum(voters) OVER (PARTITION BY airport_id))::BIGINT AS neighbour_count,
    voters / neighbour_count AS agreement,
    utc_offset_minutes AS listed_offset
FROM votes LEFT JOIN airport_codes ON code = airport_id
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY voters DESC, vote DESC) = 1
