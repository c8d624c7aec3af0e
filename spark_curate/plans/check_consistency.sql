-- Request ids with two or more distinct cities.
SELECT 'consistency' AS check_name, CAST((SELECT count(*) FROM (SELECT request_id FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) x WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(DISTINCT city) >= 2)) AS BIGINT) AS violations, (SELECT count(*) FROM (SELECT request_id FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) x WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(DISTINCT city) >= 2)) = 0 AS passed
