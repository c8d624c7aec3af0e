-- Overlapping two-sentence chunks of every document.
WITH docs AS (SELECT request_id AS doc_id, row_seq AS doc_order, concat(coalesce(entity,''), ' holds ', coalesce(event_type,''), ': ', coalesce(regexp_replace(regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),''), '. Venue: ', coalesce(venue,''), ' (', coalesce(venue_type,''), '), ', coalesce(city,''), '. Dates: ', coalesce(start_date,''), ' to ', coalesce(end_date,''), ', request ', coalesce(request_id,''), '.') AS text
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY row_seq) AS rn FROM event_rows WHERE request_id IS NOT NULL) WHERE rn = 1),
sents AS (
  SELECT doc_id, doc_order, string_split(regexp_replace(regexp_replace(text, '^[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([.!?])[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '\1' || chr(1), 'g'), chr(1)) AS s FROM docs),
raw_chunks AS (
  SELECT doc_id, doc_order, i - 1 AS chunk_no, CASE WHEN i < len(s) THEN s[i] || ' ' || s[i + 1] ELSE s[i] END AS text
  FROM sents, range(1, len(s) + 1) AS t(i)),
chunks AS (
  SELECT doc_id || '_' || CAST(chunk_no AS VARCHAR) AS chunk_id, doc_id, CAST(chunk_no AS INTEGER) AS chunk_no, doc_order, text
  FROM raw_chunks WHERE length(regexp_replace(text, '^[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0)
SELECT chunk_id, doc_id, chunk_no, doc_order, text FROM chunks
