-- uses: agg_quality_kpi
SELECT material_number, lots_decided, lots_accepted, lots_rejected FROM agg_quality_kpi
WHERE lots_decided <> lots_accepted + lots_rejected
