WITH quotes AS (
    SELECT iso_currency, rate_date, max(exch_rate_usd) AS rate
    FROM fx_rates_usd
    WHERE iso_currency IS NOT NULL AND rate_date IS NOT NULL AND exch_rate_usd > 0
    GROUP BY ALL
)
SELECT *, median(rate) OVER (
    PARTITION BY iso_currency ORDER BY rate_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
) AS median_rate
FROM quotes
QUALIFY rate > 2 * median_rate OR rate < median_rate / 2
