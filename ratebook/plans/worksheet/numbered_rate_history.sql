SELECT row_number() OVER (
    ORDER BY rate_date NULLS FIRST, exch_rate_usd DESC NULLS LAST,
             iso_currency NULLS FIRST, exch_rate_per_usd DESC NULLS LAST
) AS row_position, *
FROM fx_rates_usd
ORDER BY row_position
