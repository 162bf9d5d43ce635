SELECT * FROM fx_rates_usd
WHERE iso_currency IN ('BOV', 'CLF', 'COU', 'CUC', 'GBX', 'ILX', 'UYW', 'UYI', 'ZWL', '999')
