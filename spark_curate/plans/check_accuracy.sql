-- Gate-batch rows whose end minus start is below 0 or above 90 days.
SELECT 'accuracy' AS check_name, CAST(count_if(date_diff('day', CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(end_date, '/0000') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END) < 0 OR date_diff('day', CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(end_date, '/0000') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END) > 90) AS BIGINT) AS violations, CAST(count_if(date_diff('day', CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(end_date, '/0000') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END) < 0 OR date_diff('day', CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(end_date, '/0000') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END) > 90) AS BIGINT) = 0 AS passed FROM (SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL) b
