SELECT '1' AS source, * FROM fx_rates_usd
UNION ALL BY NAME
SELECT '2' AS source, * FROM fx_rate_feed
