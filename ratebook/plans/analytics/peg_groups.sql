WITH RECURSIVE quotes AS (
    SELECT iso_currency, rate_date, max(exch_rate_usd) AS rate
    FROM fx_rates_usd
    WHERE iso_currency IS NOT NULL AND rate_date IS NOT NULL AND exch_rate_usd > 0
    GROUP BY ALL
),
links AS (
    SELECT one.iso_currency, other.iso_currency AS partner
    FROM quotes one JOIN quotes other USING (rate_date, rate)
    GROUP BY ALL
    HAVING count(DISTINCT rate) >= 5
),
reachable AS (
    SELECT DISTINCT iso_currency, iso_currency AS member FROM quotes
    UNION
    SELECT reachable.iso_currency, partner FROM reachable JOIN links ON links.iso_currency = member
)
SELECT iso_currency, min(member) AS group_code, count(*) AS group_size
FROM reachable
GROUP BY iso_currency
