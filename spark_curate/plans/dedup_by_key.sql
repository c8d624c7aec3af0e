-- First row (smallest row_seq) per request id; nulls form one group.
SELECT row_seq, entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY row_seq) AS rn FROM event_rows) WHERE rn = 1
