SELECT * REPLACE (
    if(isfinite(total_pr_value_num_p2p), total_pr_value_num_p2p, NULL) AS total_pr_value_num_p2p,
    if(isfinite(cumulative_spend), cumulative_spend, NULL) AS cumulative_spend
)
FROM (${assembled_scorecard})
