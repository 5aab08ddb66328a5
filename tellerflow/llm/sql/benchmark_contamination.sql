WITH
docs AS (
    SELECT doc_id, regexp_extract_all({{ascii_lower_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
items AS (
    SELECT item_id, regexp_extract_all({{ascii_lower_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS n
    FROM benchmark
),
item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items WHERE n > 0
),
doc_windows AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM items WHERE n > 0)
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM doc_windows JOIN item_windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS words_hit, count(DISTINCT item) AS items_hit,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items_hit, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, words_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
