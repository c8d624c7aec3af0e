-- Dense and keyword lists fused by reciprocal rank, six kept per question.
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
               CAST((SELECT n FROM stats) AS BIGINT) AS n_chunks, (SELECT mean_len FROM stats) AS mean_len FROM raw),
qt AS (SELECT query_id, term, count(*) AS qtf FROM (SELECT query_id, unnest(regexp_extract_all(lower(replace(replace(query_text, 'İ', 'i' || chr(775)), 'Σ', 'σ')), '[^\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS term FROM search_queries WHERE query_text IS NOT NULL) GROUP BY ALL),
parts AS (
  SELECT qt.query_id, tf.chunk_id,
         sum(qt.qtf * i.idf * tf.tf * 2.5 / (tf.tf + 1.5 * (0.25 + 0.75 * l.len / i.mean_len))) AS score
  FROM qt JOIN idx i USING (term) JOIN tf USING (term) JOIN lens l USING (chunk_id) GROUP BY ALL),
every_pair AS (
  SELECT q.query_id, l.chunk_id, l.doc_order, l.chunk_no, coalesce(p.score, 0.0) AS score
  FROM (SELECT DISTINCT query_id FROM search_queries WHERE query_text IS NOT NULL) q CROSS JOIN lens l
  LEFT JOIN parts p ON p.query_id = q.query_id AND p.chunk_id = l.chunk_id),
lexical AS (
  SELECT query_id, chunk_id, score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_order, chunk_no) AS rank FROM every_pair)
  WHERE rank <= 6),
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
  WHERE rank <= 6),
fused_pairs AS (
  SELECT coalesce(d.query_id, b.query_id) AS query_id, coalesce(d.chunk_id, b.chunk_id) AS chunk_id,
         d.rank AS dense_rank, b.rank AS bm25_rank,
         coalesce(1.0 / (60 + d.rank), 0.0) + coalesce(1.0 / (60 + b.rank), 0.0) AS score
  FROM dense d FULL OUTER JOIN lexical b ON d.query_id = b.query_id AND d.chunk_id = b.chunk_id)
SELECT query_id, chunk_id, score, CAST(rank AS INTEGER) AS rank, dense_rank, bm25_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, dense_rank ASC NULLS LAST, bm25_rank ASC NULLS LAST) AS rank FROM fused_pairs)
WHERE rank <= 6
