SELECT supplier_name, count(*) AS listed, count(*) FILTER (p.invited) AS invited,
    count(*) FILTER (p.invited AND bid) AS invited_bid,
    count(*) FILTER (p.invited AND bid AND won) AS invited_bid_won,
    count(*) FILTER (won AND NOT (p.invited AND bid)) AS other_wins,
    invited_bid / nullif(count(*) FILTER (p.invited), 0) AS response_rate,
    invited_bid_won / nullif(invited_bid, 0) AS win_rate
FROM (${project_suppliers}) p
GROUP BY supplier_name
