WITH lines AS (SELECT * FROM (${checked_lines}) WHERE amount > 0),
sorted AS (
    SELECT supplier_name, list(amount ORDER BY amount) AS amounts, count(*) AS n FROM lines GROUP BY ALL HAVING n >= 10
),
medians AS (SELECT supplier_name, amounts[(n + 1) // 2] + amounts[n // 2 + 1] AS twice_the_median FROM sorted)
SELECT supplier_name, client_id, invoice_number, amount::DOUBLE AS spend, twice_the_median::DOUBLE / 2 AS median_spend
FROM lines JOIN medians USING (supplier_name)
WHERE amount > 10 * twice_the_median
