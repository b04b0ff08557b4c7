-- uses: fct_inspection_lot_lifecycle
-- Discrete quantiles of days to decision per material and period.
SELECT p AS period_type, date_trunc(p, decision_date)::DATE AS period_start, material_number, count(*) AS n,
  quantile_disc(days_to_decision, 0.5) AS p50_days, quantile_disc(days_to_decision, 0.9) AS p90_days
FROM fct_inspection_lot_lifecycle, (VALUES ('month'), ('quarter'), ('year')) AS t(p)
WHERE days_to_decision IS NOT NULL
GROUP BY 1, 2, 3
