WITH quotes AS (
    SELECT iso_currency, rate_date, max(exch_rate_usd) AS rate
    FROM fx_rates_usd
    WHERE iso_currency IS NOT NULL AND rate_date IS NOT NULL AND exch_rate_usd > 0
    GROUP BY ALL
),
falls AS (
    SELECT *, max(rate) OVER (PARTITION BY iso_currency ORDER BY rate_date) AS peak,
           1 - rate / peak AS fall
    FROM quotes
)
SELECT iso_currency, fall AS max_fall,
       (SELECT min(rate_date) FROM quotes
        WHERE quotes.iso_currency = falls.iso_currency AND quotes.rate = falls.peak) AS peak_date,
       rate_date AS trough_date
FROM falls
QUALIFY row_number() OVER (PARTITION BY iso_currency ORDER BY fall DESC, rate_date) = 1
