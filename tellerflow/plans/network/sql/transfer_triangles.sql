WITH links AS (SELECT from_account AS src, to_account AS dst, count(*) AS n FROM ({{transfers}}) GROUP BY ALL)
SELECT a.src AS account_a, b.src AS account_b, c.src AS account_c, a.n + b.n + c.n AS transfer_count
FROM links a JOIN links b ON a.dst = b.src JOIN links c ON b.dst = c.src AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
