SELECT clientid, po_number, line_number, loaded_at, supplier_name_original, po_created_date, line_currency,
    value_po::DOUBLE AS value_po, effective_at, rate_multiplier::DOUBLE AS rate_multiplier,
    value_po_converted::DOUBLE AS value_po_converted, value_usd::DOUBLE AS value_usd
FROM (${converted_lines})
