SELECT DISTINCT * EXCLUDE (loaded_at) FROM po_lines
