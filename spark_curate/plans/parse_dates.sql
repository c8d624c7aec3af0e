-- Stored date strings read month first; anything else is null.
SELECT row_seq, CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(start_date, '/0000') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END AS start_date, CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(end_date, '/0000') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END AS end_date FROM event_rows
