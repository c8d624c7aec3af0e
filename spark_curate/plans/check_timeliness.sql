-- Gate-batch rows starting outside 2026-2027.
SELECT 'timeliness' AS check_name, CAST(count_if(CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END < DATE '2026-01-01' OR CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END > DATE '2027-12-31') AS BIGINT) AS violations, CAST(count_if(CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END < DATE '2026-01-01' OR CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END > DATE '2027-12-31') AS BIGINT) = 0 AS passed FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b
