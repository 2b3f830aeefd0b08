-- Best catalog entry per question by shared routing terms; ties to the smaller position.
WITH q AS (
  SELECT question_id, list_filter(regexp_extract_all(lower(COALESCE(question, '')), '[a-z0-9_]+'),
         lambda x: NOT list_contains(['a', 'about', 'an', 'and', 'are', 'by', 'did', 'do', 'for', 'had', 'has', 'have',
                                 'how', 'in', 'is', 'last', 'me', 'most', 'of', 'on', 'show', 'the', 'this', 'to',
                                 'was', 'week', 'what', 'when', 'where', 'which', 'with'], x)) AS kept
  FROM questions),
qt AS (
  SELECT question_id, list_distinct(list_concat(kept,
         list_transform(list_filter(kept, lambda x: length(x) > 3 AND suffix(x, 's') AND NOT suffix(x, 'ss')),
                        lambda x: x[1:length(x) - 1]))) AS terms
  FROM q),
texts AS (
  SELECT position, query_id, replace(query_id, '_', ' ') AS txt FROM query_catalog
  UNION ALL SELECT position, query_id, description FROM query_catalog
  UNION ALL SELECT position, query_id, unnest(examples) FROM query_catalog),
tw AS (
  SELECT position, query_id, list_filter(regexp_extract_all(lower(txt), '[a-z0-9_]+'),
         lambda x: NOT list_contains(['a', 'about', 'an', 'and', 'are', 'by', 'did', 'do', 'for', 'had', 'has', 'have',
                                 'how', 'in', 'is', 'last', 'me', 'most', 'of', 'on', 'show', 'the', 'this', 'to',
                                 'was', 'week', 'what', 'when', 'where', 'which', 'with'], x)) AS kept
  FROM texts),
ct AS (
  SELECT DISTINCT position, query_id, unnest(list_concat(kept,
         list_transform(list_filter(kept, lambda x: length(x) > 3 AND suffix(x, 's') AND NOT suffix(x, 'ss')),
                        lambda x: x[1:length(x) - 1]))) AS term FROM tw
  UNION
  SELECT position, query_id, unnest(hints) FROM query_catalog),
scores AS (
  SELECT qt.question_id, ct.position, ct.query_id,
         len(list_intersect(qt.terms, list(ct.term))) AS score,
         list_sort(list_intersect(qt.terms, list(ct.term))) AS matched_terms
  FROM qt CROSS JOIN ct
  GROUP BY qt.question_id, ct.position, ct.query_id, qt.terms),
best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY score DESC, position) = 1)
SELECT question_id,
       CASE WHEN score > 0 THEN query_id END AS query_id,
       CAST(score AS INTEGER) AS score,
       CASE WHEN score > 0 THEN matched_terms ELSE [] END AS matched_terms
FROM best
