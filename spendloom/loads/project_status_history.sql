WITH states AS (
    SELECT * FROM s2c_summary
    WHERE projectid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY projectid, loaded_at
        ORDER BY total_spend_project_usd DESC NULLS LAST, project_status DESC NULLS LAST
    ) = 1
),
openings AS (
    SELECT * FROM states
    WINDOW timeline AS (PARTITION BY projectid ORDER BY loaded_at)
    QUALIFY row_number() OVER timeline = 1
        OR project_status IS DISTINCT FROM lag(project_status) OVER timeline
        OR total_spend_project_usd IS DISTINCT FROM lag(total_spend_project_usd) OVER timeline
)
SELECT projectid, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY projectid ORDER BY loaded_at) AS valid_to,
    project_status, total_spend_project_usd
FROM openings
