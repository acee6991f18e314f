WITH rates AS (
    SELECT *, date_trunc('month', effdt) AS published_in FROM fx_rates WHERE from_cur IS NOT NULL AND effdt IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(published_in), max(published_in), INTERVAL 1 MONTH)) AS month FROM rates
)
SELECT from_cur, year(month)::INTEGER AS eff_year, month(month)::INTEGER AS eff_month, max(effdt) AS effective_at,
    first(rate_mult ORDER BY effdt DESC, rate_mult DESC NULLS LAST) AS rate_mult,
    count(*) FILTER (published_in = month) AS rates_published
FROM months JOIN rates ON published_in <= month
GROUP BY ALL
