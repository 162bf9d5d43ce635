WITH quotes AS (
    SELECT iso_currency, rate_date, max(exch_rate_usd) AS rate
    FROM fx_rates_usd
    WHERE iso_currency IS NOT NULL AND rate_date IS NOT NULL AND exch_rate_usd > 0
    GROUP BY ALL
),
spans AS (
    SELECT iso_currency, min(rate_date) AS first_date, max(rate_date) AS last_date
    FROM quotes GROUP BY iso_currency
),
calendar AS (
    SELECT iso_currency,
           first_date + unnest(range(last_date - first_date + 1))::INT AS calendar_date
    FROM spans
)
SELECT calendar.iso_currency, calendar_date, rate_date AS quoted_on, rate
FROM calendar
ASOF JOIN quotes ON calendar.iso_currency = quotes.iso_currency AND calendar_date >= rate_date
