WITH reasons (iso_currency, reason) AS (
    VALUES ('BOV', 'unit of account'), ('CLF', 'unit of account'), ('COU', 'unit of account'),
           ('CUC', 'equal to the dollar'), ('GBX', 'hundredth of a currency'),
           ('ILX', 'hundredth of a currency'), ('UYW', 'unit of account'),
           ('UYI', 'unit of account'), ('ZWL', 'unstable'), ('999', 'placeholder')
)
SELECT *, (SELECT count(*) FROM fx_rates_usd rates
           WHERE rates.iso_currency = reasons.iso_currency) AS rate_rows
FROM reasons
