WITH quotes AS (
    SELECT iso_currency, rate_date, max(exch_rate_usd) AS rate
    FROM fx_rates_usd
    WHERE iso_currency IS NOT NULL AND rate_date IS NOT NULL AND exch_rate_usd > 0
    GROUP BY ALL
),
moves AS (
    SELECT *, ln(rate / lag(rate) OVER (PARTITION BY iso_currency ORDER BY rate_date)) AS log_return
    FROM quotes
)
SELECT iso_currency, rate_date, log_return,
       CASE WHEN count(log_return) OVER recent < 20 THEN NULL
            WHEN min(log_return) OVER recent = max(log_return) OVER recent THEN 0
            ELSE stddev_samp(log_return) OVER recent
       END AS volatility
FROM moves
WINDOW recent AS (PARTITION BY iso_currency ORDER BY rate_date ROWS 19 PRECEDING)
