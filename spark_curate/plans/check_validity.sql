-- Stored request ids that break the id format; null violates.
SELECT 'validity' AS check_name, CAST(count_if(NOT coalesce(regexp_full_match(request_id, 'GOV-\p{Nd}{4}-\p{Nd}{4}\n?'), false)) AS BIGINT) AS violations, CAST(count_if(NOT coalesce(regexp_full_match(request_id, 'GOV-\p{Nd}{4}-\p{Nd}{4}\n?'), false)) AS BIGINT) = 0 AS passed FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b
