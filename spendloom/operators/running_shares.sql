-- The top-share cut. The including statement supplies weights(scope, name, weight, digits).
WITH in_millionths AS (
    SELECT *, CAST(weight * 1000000 AS HUGEINT) AS part, CAST(10 ** digits AS HUGEINT) AS per_percent
    FROM weights
),
fractions AS (
    SELECT *, abs(part) * 100 * per_percent AS numerator, nullif(sum(part) OVER (PARTITION BY scope), 0) AS whole
    FROM in_millionths
),
divided AS (
    SELECT *, numerator // abs(whole) AS quotient, 2 * (numerator % abs(whole)) AS twice_the_rest
    FROM fractions
),
rounded AS (
    SELECT *, sign(part) * sign(whole) * (quotient + CASE
        WHEN twice_the_rest > abs(whole) THEN 1
        WHEN twice_the_rest = abs(whole) THEN quotient % 2
        ELSE 0 END) AS units
    FROM divided
    WHERE name IS NOT NULL
)
SELECT scope, name, weight,
    row_number() OVER in_order AS position,
    units::DOUBLE / per_percent::DOUBLE AS share,
    (sum(units) OVER in_order)::DOUBLE / per_percent::DOUBLE AS running_share,
    coalesce(units > 0 AND sum(units) OVER in_order <= 90 * per_percent, false) AS kept
FROM rounded
WINDOW in_order AS (PARTITION BY scope ORDER BY weight DESC, name ROWS UNBOUNDED PRECEDING)
