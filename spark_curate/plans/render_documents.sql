-- One three-sentence document per distinct non-null request id, from its first row.
SELECT request_id AS doc_id, row_seq AS doc_order, concat(coalesce(entity,''), ' holds ', coalesce(event_type,''), ': ', coalesce(regexp_replace(regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),''), '. Venue: ', coalesce(venue,''), ' (', coalesce(venue_type,''), '), ', coalesce(city,''), '. Dates: ', coalesce(start_date,''), ' to ', coalesce(end_date,''), ', request ', coalesce(request_id,''), '.') AS text
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY row_seq) AS rn FROM event_rows WHERE request_id IS NOT NULL) WHERE rn = 1
