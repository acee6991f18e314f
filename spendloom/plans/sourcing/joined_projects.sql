SELECT orig_supplier_name
FROM s2c_summary LEFT JOIN s2c_detail USING (projectid) LEFT JOIN s2c_contact USING (projectid)
