SELECT s.store_id, s.region_id, store_name, store_city, store_state, store_phone, store_format,
       sales_district, sales_region, s.source_file_name, s.ingested_at
FROM pos_stores s LEFT JOIN pos_regions r ON s.region_id = r.region_id
WHERE s.store_id IS NOT NULL
