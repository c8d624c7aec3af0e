-- Null fields of every registry row, in field order.
SELECT row_seq, missing, len(missing) = 0 AS passed FROM (
  SELECT row_seq, list_filter([CASE WHEN entity IS NULL THEN 'entity' END, CASE WHEN event_type IS NULL THEN 'event_type' END, CASE WHEN title IS NULL THEN 'title' END, CASE WHEN start_date IS NULL THEN 'start_date' END, CASE WHEN end_date IS NULL THEN 'end_date' END, CASE WHEN venue_type IS NULL THEN 'venue_type' END, CASE WHEN venue IS NULL THEN 'venue' END, CASE WHEN city IS NULL THEN 'city' END, CASE WHEN request_id IS NULL THEN 'request_id' END], lambda x: x IS NOT NULL) AS missing
  FROM event_rows)
