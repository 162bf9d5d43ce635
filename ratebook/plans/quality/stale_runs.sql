WITH quotes AS (
    SELECT iso_currency, rate_date, max(exch_rate_usd) AS rate
    FROM fx_rates_usd
    WHERE iso_currency IS NOT NULL AND rate_date IS NOT NULL AND exch_rate_usd > 0
    GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY iso_currency ORDER BY rate_date)
            - row_number() OVER (PARTITION BY iso_currency, rate ORDER BY rate_date) AS island
    FROM quotes
)
SELECT iso_currency, min(rate_date) AS first_date, max(rate_date) AS last_date,
       count(*) AS quotes, rate
FROM islands
GROUP BY iso_currency, rate, island
HAVING count(*) >= 5
