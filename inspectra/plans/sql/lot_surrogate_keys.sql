-- Surrogate key of every distinct raw lot number.
SELECT prueflos, ('0x' || substr(md5(concat_ws('||', coalesce(upper(trim(CAST(prueflos AS VARCHAR))), '«null»'))), 1, 16))::UBIGINT::DECIMAL(38,0) AS inspection_lot_sid FROM (SELECT DISTINCT prueflos FROM sap_qals)
