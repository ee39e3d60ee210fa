SELECT CAST(earlier * least(16, total) // total + 1 AS INTEGER) AS range_no, min(row_key) AS first_key,
    max(row_key) AS last_key, count(*) AS records
FROM (
    SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS earlier, count(*) OVER () AS total
    FROM (SELECT DISTINCT row_key FROM store_cells)
)
GROUP BY range_no
