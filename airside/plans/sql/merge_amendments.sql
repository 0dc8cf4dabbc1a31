SELECT *, NULL::BIGINT AS amendment_id
FROM flights ANTI JOIN winners USING (fl_date, airline_id, fl_num, origin_airport_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, filed_at) FROM winners WHERE change_type = 'upsert'
