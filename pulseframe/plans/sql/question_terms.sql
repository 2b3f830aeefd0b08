-- Sorted distinct routing terms of every question.
WITH w AS (
  SELECT question_id, list_filter(regexp_extract_all(lower(COALESCE(question, '')), '[a-z0-9_]+'),
         lambda x: NOT list_contains(['a', 'about', 'an', 'and', 'are', 'by', 'did', 'do', 'for', 'had', 'has', 'have',
                                 'how', 'in', 'is', 'last', 'me', 'most', 'of', 'on', 'show', 'the', 'this', 'to',
                                 'was', 'week', 'what', 'when', 'where', 'which', 'with'], x)) AS kept
  FROM questions)
SELECT question_id,
       list_sort(list_distinct(list_concat(kept,
         list_transform(list_filter(kept, lambda x: length(x) > 3 AND suffix(x, 's') AND NOT suffix(x, 'ss')),
                        lambda x: x[1:length(x) - 1])))) AS terms
FROM w
