-- One row per group of rows equal in all nine fields, with the group's smallest row_seq.
SELECT min(row_seq) AS row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows GROUP BY ALL
