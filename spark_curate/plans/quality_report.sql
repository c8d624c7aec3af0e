-- All ten checks on the gate batch and the overall verdict.
WITH c AS (SELECT 'dimensions' AS suite, 'completeness' AS check_name, CAST(count_if(entity IS NULL) + count_if(title IS NULL) + count_if(request_id IS NULL) AS BIGINT) AS violations FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b UNION ALL SELECT 'dimensions' AS suite, 'accuracy' AS check_name, CAST(count_if(date_diff('day', CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(end_date, '/0000') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END) < 0 OR date_diff('day', CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(end_date, '/0000') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END) > 90) AS BIGINT) AS violations FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b UNION ALL SELECT 'dimensions' AS suite, 'timeliness' AS check_name, CAST(count_if(CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END < DATE '2026-01-01' OR CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END > DATE '2027-12-31') AS BIGINT) AS violations FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b UNION ALL SELECT 'dimensions' AS suite, 'validity' AS check_name, CAST(count_if(NOT coalesce(regexp_full_match(request_id, 'GOV-\p{Nd}{4}-\p{Nd}{4}\n?'), false)) AS BIGINT) AS violations FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b UNION ALL SELECT 'expectations' AS suite, 'not_null_request_id' AS check_name, CAST(count_if(request_id IS NULL) AS BIGINT) AS violations FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b UNION ALL SELECT 'expectations' AS suite, 'not_null_entity' AS check_name, CAST(count_if(entity IS NULL) AS BIGINT) AS violations FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b UNION ALL SELECT 'expectations' AS suite, 'not_null_city' AS check_name, CAST(count_if(city IS NULL) AS BIGINT) AS violations FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b UNION ALL SELECT 'expectations' AS suite, 'regex_request_id' AS check_name, CAST(count_if(request_id IS NOT NULL AND NOT coalesce(regexp_full_match(request_id, 'GOV-\p{Nd}{4}-\p{Nd}{4}\n?'), false)) AS BIGINT) AS violations FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b UNION ALL SELECT 'dimensions', 'consistency', CAST((SELECT count(*) FROM (SELECT request_id FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) x WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(DISTINCT city) >= 2)) AS BIGINT) UNION ALL SELECT 'dimensions', 'uniqueness', CAST(((SELECT count(*) FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) x) - (SELECT count(*) FROM (SELECT DISTINCT request_id FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) y))) AS BIGINT))
SELECT suite, check_name, violations, violations = 0 AS passed FROM c
UNION ALL SELECT 'gate', 'gate', CAST(count_if(violations > 0) AS BIGINT), bool_and(violations = 0) FROM c
