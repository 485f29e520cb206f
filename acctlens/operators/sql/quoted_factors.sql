-- The factor to TWD of each currency whose unit is understood.
SELECT currency AS currency_type, CASE unit WHEN 'per_1' THEN twd ELSE twd / 100 END AS factor
FROM fx_rates
WHERE unit IN ('per_1', 'per_100')
