-- Inclusive event length in days.
SELECT row_seq, CAST(date_diff('day', CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(end_date, '/0000') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END) + 1 AS INTEGER) AS duration_days FROM event_rows
