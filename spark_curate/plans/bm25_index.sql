-- Document frequency and floored Okapi IDF of every term.
WITH docs AS (SELECT request_id AS doc_id, row_seq AS doc_order, concat(coalesce(entity,''), ' holds ', coalesce(event_type,''), ': ', coalesce(regexp_replace(regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),''), '. Venue: ', coalesce(venue,''), ' (', coalesce(venue_type,''), '), ', coalesce(city,''), '. Dates: ', coalesce(start_date,''), ' to ', coalesce(end_date,''), ', request ', coalesce(request_id,''), '.') AS text
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY row_seq) AS rn FROM event_rows WHERE request_id IS NOT NULL) WHERE rn = 1),
sents AS (
  SELECT doc_id, doc_order, string_split(regexp_replace(regexp_replace(text, '^[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '([.!?])[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '\1' || chr(1), 'g'), chr(1)) AS s FROM docs),
raw_chunks AS (
  SELECT doc_id, doc_order, i - 1 AS chunk_no, CASE WHEN i < len(s) THEN s[i] || ' ' || s[i + 1] ELSE s[i] END AS text
  FROM sents, range(1, len(s) + 1) AS t(i)),
chunks AS (
  SELECT doc_id || '_' || CAST(chunk_no AS VARCHAR) AS chunk_id, doc_id, CAST(chunk_no AS INTEGER) AS chunk_no, doc_order, text
  FROM raw_chunks WHERE length(regexp_replace(text, '^[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0),
toks AS (
  SELECT chunk_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token
  FROM (SELECT chunk_id, regexp_extract_all(lower(replace(replace(text, 'İ', 'i' || chr(775)), 'Σ', 'σ')), '[^\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS t FROM chunks)),
lens AS (SELECT c.chunk_id, c.doc_order, c.chunk_no, count(t.token) AS len FROM chunks c LEFT JOIN toks t USING (chunk_id) GROUP BY ALL),
stats AS (SELECT count(*) AS n, avg(len) AS mean_len FROM lens),
tf AS (SELECT chunk_id, token AS term, count(*) AS tf FROM toks GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
raw AS (SELECT term, df, ln((SELECT n FROM stats) - df + 0.5) - ln(df + 0.5) AS r FROM dfs),
idx AS (SELECT term, CAST(df AS BIGINT) AS df, CASE WHEN r < 0 THEN 0.25 * (SELECT avg(r) FROM raw) ELSE r END AS idf,
               CAST((SELECT n FROM stats) AS BIGINT) AS n_chunks, (SELECT mean_len FROM stats) AS mean_len FROM raw)
SELECT term, df, idf, n_chunks, mean_len FROM idx
