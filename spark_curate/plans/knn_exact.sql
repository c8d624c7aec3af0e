-- The six chunks nearest each question vector by cosine similarity.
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
latest AS (
  SELECT chunk_id, arg_max(embedding, (indexed_at, vec_id)) AS e FROM chunk_vectors WHERE embedding IS NOT NULL GROUP BY chunk_id),
scaled AS (
  SELECT chunk_id, e, sqrt(list_sum(list_transform(e, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm FROM latest),
collection AS (
  SELECT c.chunk_id, c.doc_id, c.text, list_transform(s.e, lambda x: CAST(CAST(x AS DOUBLE) / s.norm AS FLOAT)) AS embedding
  FROM chunks c JOIN scaled s USING (chunk_id) WHERE s.norm > 0),
dense AS (
  SELECT query_id, chunk_id, score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT q.query_id, c.chunk_id, (list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])) / (sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[]))) * sqrt(list_dot_product(CAST(c.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[]))))) AS score,
           row_number() OVER (PARTITION BY q.query_id ORDER BY round((list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])) / (sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[]))) * sqrt(list_dot_product(CAST(c.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[]))))), 6) DESC, c.chunk_id) AS rank
    FROM search_queries q CROSS JOIN collection c WHERE q.embedding IS NOT NULL)
  WHERE rank <= 6)
SELECT query_id, chunk_id, score, rank FROM dense
