-- uses: material
SELECT ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(material_number AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS material_sid, material_number, product_family, plant_count, first_lot_date, latest_lot_date
FROM material
