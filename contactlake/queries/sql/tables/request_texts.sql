-- The saved searches with their lower-cased term as text.
SELECT *, lower(term) AS text FROM search_requests
