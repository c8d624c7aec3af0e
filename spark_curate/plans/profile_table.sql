-- Nulls per record field, with row and column counts.
SELECT 'entity' AS column_name, 1 AS position, CAST(count_if(entity IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM event_rows UNION ALL
SELECT 'event_type' AS column_name, 2 AS position, CAST(count_if(event_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM event_rows UNION ALL
SELECT 'title' AS column_name, 3 AS position, CAST(count_if(title IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM event_rows UNION ALL
SELECT 'start_date' AS column_name, 4 AS position, CAST(count_if(start_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM event_rows UNION ALL
SELECT 'end_date' AS column_name, 5 AS position, CAST(count_if(end_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM event_rows UNION ALL
SELECT 'venue_type' AS column_name, 6 AS position, CAST(count_if(venue_type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM event_rows UNION ALL
SELECT 'venue' AS column_name, 7 AS position, CAST(count_if(venue IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM event_rows UNION ALL
SELECT 'city' AS column_name, 8 AS position, CAST(count_if(city IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM event_rows UNION ALL
SELECT 'request_id' AS column_name, 9 AS position, CAST(count_if(request_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM event_rows
