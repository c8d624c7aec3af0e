-- Rows repeating an earlier request id.
SELECT 'uniqueness' AS check_name, CAST(((SELECT count(*) FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) x) - (SELECT count(*) FROM (SELECT DISTINCT request_id FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) y))) AS BIGINT) AS violations, ((SELECT count(*) FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) x) - (SELECT count(*) FROM (SELECT DISTINCT request_id FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) y))) = 0 AS passed
