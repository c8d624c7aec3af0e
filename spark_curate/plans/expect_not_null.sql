-- Null request_id, entity and city in the gate batch.
SELECT 'not_null_request_id' AS check_name, CAST(count_if(request_id IS NULL) AS BIGINT) AS violations, CAST(count_if(request_id IS NULL) AS BIGINT) = 0 AS passed FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b UNION ALL
SELECT 'not_null_entity' AS check_name, CAST(count_if(entity IS NULL) AS BIGINT) AS violations, CAST(count_if(entity IS NULL) AS BIGINT) = 0 AS passed FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b UNION ALL
SELECT 'not_null_city' AS check_name, CAST(count_if(city IS NULL) AS BIGINT) AS violations, CAST(count_if(city IS NULL) AS BIGINT) = 0 AS passed FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b
