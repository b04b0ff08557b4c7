-- uses: fct_inspection_lot_lifecycle
SELECT inspection_lot_sid, lot_status, is_accepted, is_rejected FROM fct_inspection_lot_lifecycle
WHERE (lot_status = 'ACCEPTED' AND is_accepted IS NOT TRUE) OR (lot_status = 'REJECTED' AND is_rejected IS NOT TRUE)
   OR (is_accepted AND is_rejected)
