-- uses: bridge_lot_defect_code
SELECT inspection_lot_sid, sum(allocation_factor) AS factor_sum FROM bridge_lot_defect_code
GROUP BY 1 HAVING abs(sum(allocation_factor) - 1.0) > 0.0001
