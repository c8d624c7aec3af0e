-- Surplus whole rows and surplus request ids.
SELECT (SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT entity, event_type, title, start_date, end_date, venue_type, venue, city, request_id FROM event_rows)) AS BIGINT) FROM event_rows) AS surplus_rows,
       (SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT request_id FROM event_rows)) AS BIGINT) FROM event_rows) AS surplus_ids
