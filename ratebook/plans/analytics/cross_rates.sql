WITH quotes AS (
    SELECT iso_currency, rate_date, max(exch_rate_usd) AS rate
    FROM fx_rates_usd
    WHERE iso_currency IS NOT NULL AND rate_date IS NOT NULL AND exch_rate_usd > 0
    GROUP BY ALL
)
SELECT other.iso_currency, rate_date, other.rate / base.rate AS to_base,
       base.rate / other.rate AS per_base
FROM quotes other JOIN quotes base USING (rate_date)
WHERE base.iso_currency = 'CAD' AND other.iso_currency <> 'CAD'
