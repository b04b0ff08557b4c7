-- uses: dim_inspection_lot, inspection_result, defect
-- Per material: yield, reject rate, defect PPM and in-spec rate from three grains.
SELECT l.material_number, l.lots_total, l.lots_decided, l.lots_accepted, l.lots_rejected,
  CASE WHEN (l.lots_decided) > 0 THEN ((2 * (l.lots_accepted)::HUGEINT * 10000 + (l.lots_decided)) // (2 * (l.lots_decided)::HUGEINT))::DOUBLE / 10000 END AS first_pass_yield,
  CASE WHEN (l.lots_decided) > 0 THEN ((2 * (l.lots_rejected)::HUGEINT * 10000 + (l.lots_decided)) // (2 * (l.lots_decided)::HUGEINT))::DOUBLE / 10000 END AS reject_rate,
  l.inspected_quantity, coalesce(f.defects, 0)::BIGINT AS defect_quantity,
  CASE WHEN (l.inspected_quantity) > 0 THEN ((2 * (coalesce(f.defects, 0))::HUGEINT * 100000000 + (l.inspected_quantity)) // (2 * (l.inspected_quantity)::HUGEINT))::DOUBLE / 100 END AS defect_ppm,
  coalesce(r.results, 0)::BIGINT AS results_total, coalesce(r.in_spec, 0)::BIGINT AS in_spec_results,
  CASE WHEN (coalesce(r.results, 0)) > 0 THEN ((2 * (coalesce(r.in_spec, 0))::HUGEINT * 10000 + (coalesce(r.results, 0))) // (2 * (coalesce(r.results, 0))::HUGEINT))::DOUBLE / 10000 END AS in_spec_rate
FROM (SELECT material_number, count(*)::BIGINT AS lots_total, count(*) FILTER (WHERE is_decision_made)::BIGINT AS lots_decided,
        count(*) FILTER (WHERE is_accepted)::BIGINT AS lots_accepted, count(*) FILTER (WHERE is_rejected)::BIGINT AS lots_rejected,
        sum(lot_quantity)::BIGINT AS inspected_quantity
      FROM dim_inspection_lot GROUP BY material_number) l
LEFT JOIN (SELECT d.material_number, count(*) AS results, count(*) FILTER (WHERE r.is_in_spec) AS in_spec
           FROM inspection_result r JOIN dim_inspection_lot d ON r.inspection_lot_number = d.inspection_lot_number
           GROUP BY 1) r ON l.material_number = r.material_number
LEFT JOIN (SELECT d.material_number, sum(f.defect_quantity) AS defects
           FROM defect f JOIN dim_inspection_lot d ON f.inspection_lot_number = d.inspection_lot_number
           GROUP BY 1) f ON l.material_number = f.material_number
