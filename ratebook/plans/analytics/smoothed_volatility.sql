WITH quotes AS (
    SELECT iso_currency, rate_date, max(exch_rate_usd) AS rate
    FROM fx_rates_usd
    WHERE iso_currency IS NOT NULL AND rate_date IS NOT NULL AND exch_rate_usd > 0
    GROUP BY ALL
),
moves AS (
    SELECT *, ln(rate / lag(rate) OVER (PARTITION BY iso_currency ORDER BY rate_date)) AS log_return
    FROM quotes
),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY iso_currency ORDER BY rate_date) AS step
    FROM moves WHERE log_return IS NOT NULL
)
SELECT today.iso_currency, today.rate_date,
       sqrt(sum(pow(0.94::DOUBLE, today.step - past.step) * past.log_return * past.log_return
                * CASE WHEN past.step = 1 THEN 1 ELSE 0.06 END)) AS volatility
FROM steps today
JOIN steps past ON past.iso_currency = today.iso_currency AND past.step <= today.step
GROUP BY ALL
