WITH latest_verdicts AS (
    SELECT customer_party_id AS client, flag_removed_clients AS verdict
    FROM spend_raw
    WHERE customer_party_id IS NOT NULL AND flag_removed_clients IN ('Removed', 'Retained')
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY customer_party_id)
), clients AS (
    SELECT client FROM latest_verdicts GROUP BY client HAVING bool_and(verdict = 'Removed')
), erased AS (
    SELECT 'client' AS kind, client AS id, true AS is_erased FROM clients
    UNION ALL
    SELECT 'project', projectid, true
    FROM s2c_summary LEFT JOIN clients ON clientid = client
    GROUP BY projectid HAVING bool_and(client IS NOT NULL)
), tables(table_name, kind) AS (
    VALUES ('spend_raw', 'client'), ('po_lines', 'client'), ('pr_header', 'client'), ('pr_detail', 'client'),
        ('s2c_summary', 'client'), ('s2c_detail', 'project'), ('s2c_contact', 'project')
), given AS (
    SELECT 'spend_raw' AS source, customer_party_id AS id FROM spend_raw
    UNION ALL SELECT 'po_lines', CAST(clientid AS varchar) FROM po_lines
    UNION ALL SELECT 'pr_header', clientid FROM pr_header
    UNION ALL SELECT 'pr_detail', clientid FROM pr_detail
    UNION ALL SELECT 's2c_summary', clientid FROM s2c_summary
    UNION ALL SELECT 's2c_detail', projectid FROM s2c_detail
    UNION ALL SELECT 's2c_contact', projectid FROM s2c_contact
)
SELECT table_name, count(is_erased) AS rows_erased, count(source) - count(is_erased) AS rows_kept,
    count(DISTINCT erased.id) AS ids_erased, count(DISTINCT given.id) - count(DISTINCT erased.id) AS ids_kept
FROM tables
LEFT JOIN given ON source = table_name
LEFT JOIN erased ON erased.kind = tables.kind AND erased.id = given.id
GROUP BY table_name
