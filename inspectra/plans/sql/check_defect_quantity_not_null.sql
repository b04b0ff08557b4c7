-- uses: defect
SELECT notification_number, defect_item_number, defect_code, code_group FROM defect WHERE defect_quantity IS NULL
