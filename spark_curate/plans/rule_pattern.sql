-- Stripped request id and whether it is exactly GOV-dddd-dddd with Unicode digits.
SELECT row_seq, request_id, coalesce(regexp_full_match(request_id, 'GOV-\p{Nd}{4}-\p{Nd}{4}'), false) AS passed
FROM (SELECT row_seq, regexp_replace(request_id, '^[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS request_id FROM event_rows)
