SELECT lower(origin) AS spelling, count(*) AS deliveries FROM fx_rate_feed GROUP BY ALL
