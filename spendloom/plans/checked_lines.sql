SELECT * FROM (${invoice_lines}) WHERE passed
