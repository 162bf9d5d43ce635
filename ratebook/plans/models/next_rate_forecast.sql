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
pairs AS (
    SELECT *, lag(log_return) OVER (PARTITION BY iso_currency ORDER BY rate_date) AS earlier
    FROM moves
),
fits AS (
    SELECT iso_currency, count(*) AS pair_count, regr_slope(log_return, earlier) AS slope,
           max(rate_date) AS last_date, arg_max(rate, rate_date) AS last_rate,
           regr_intercept(log_return, earlier) + slope * arg_max(log_return, rate_date) AS predicted
    FROM pairs
    WHERE earlier IS NOT NULL
    GROUP BY iso_currency
    HAVING count(*) >= 20 AND count(DISTINCT earlier) > 1
)
SELECT iso_currency, pair_count, slope, last_date,
       CASE WHEN predicted BETWEEN -10 AND 10 THEN last_rate * exp(predicted) END AS forecast_rate
FROM fits
