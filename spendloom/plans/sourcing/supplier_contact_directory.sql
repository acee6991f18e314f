WITH contacts AS (
    SELECT *, translate(
        trim(supplier_contact_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM s2c_contact
    WHERE email <> ''
),
names AS (
    SELECT email, first(supplier_contact_name ORDER BY loaded_at DESC, supplier_contact_name) AS contact_name
    FROM contacts WHERE supplier_contact_name IS NOT NULL GROUP BY ALL
),
shared AS (
    SELECT supplier_name, email, count(DISTINCT projectid) AS project_count
    FROM (${project_suppliers}) JOIN contacts USING (projectid)
    GROUP BY ALL
)
SELECT supplier_name,
    row_number() OVER (PARTITION BY supplier_name ORDER BY project_count DESC, email)::INTEGER AS position,
    email, contact_name, project_count
FROM shared LEFT JOIN names USING (email)
QUALIFY position <= 3
