-- Null cells in entity, title and request_id of the gate batch.
SELECT 'completeness' AS check_name, CAST(count_if(entity IS NULL) + count_if(title IS NULL) + count_if(request_id IS NULL) AS BIGINT) AS violations, CAST(count_if(entity IS NULL) + count_if(title IS NULL) + count_if(request_id IS NULL) AS BIGINT) = 0 AS passed FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b
