"""Job registry: re-exports every job and groups them by subject area in ``JOBS``."""

from spendloom.loads.archive import source_archive
from spendloom.loads.extracts import load_requisition_extracts, load_spend_extracts
from spendloom.loads.order_lines import po_lines_upsert, po_month_backfill
from spendloom.loads.project_history import project_status_history
from spendloom.loads.purge import removed_client_purge
from spendloom.loads.spend_cut import spend_cut_incremental
from spendloom.loads.supplier_master import supplier_master_merge
from spendloom.models.aliases import alias_suggestions
from spendloom.models.categories import supplier_category_prediction
from spendloom.models.entities import supplier_entity_resolution
from spendloom.models.forecast import category_spend_forecast
from spendloom.models.recommendations import supplier_recommendations
from spendloom.models.segments import supplier_segments
from spendloom.models.sourcing import award_prediction, savings_rate_prediction
from spendloom.plans.orders.exchange_rates import (
    convert_currency,
    fx_coverage_gaps,
    fx_month_end_rates,
    fx_restatement,
)
from spendloom.plans.orders.frequent_names import (
    approx_frequent_suppliers,
    pareto_by_count,
    pareto_threshold_sweep,
)
from spendloom.plans.orders.suppliers import (
    approx_supplier_reach,
    po_dedup_loss,
    po_monthly_trend,
)
from spendloom.plans.profile import source_column_profile
from spendloom.plans.requisitions.reports import (
    pr_header_preview,
    pr_reconciliation,
    pr_supplier_ranking,
    pr_to_po_lead_time,
)
from spendloom.plans.scorecard.assembly import scorecard_findings, supplier_scorecard
from spendloom.plans.scorecard.purchasing import po_metrics, pr_metrics, spend_metrics
from spendloom.plans.scorecard.refresh import (
    full_refresh,
    refresh_catalog,
    refresh_warehouse,
)
from spendloom.plans.scorecard.reports import (
    scorecard_changes,
    scorecard_shortlist,
    scorecard_spend_bridge,
)
from spendloom.plans.scorecard.sourcing import (
    award_rate,
    s2c_cohort_metrics,
    s2c_metrics,
)
from spendloom.plans.scorecard.spine import supplier_spine
from spendloom.plans.sourcing.competition import (
    sourcing_funnel,
    supplier_contact_directory,
    supplier_head_to_head,
    supplier_win_rank,
    uncontested_awards,
)
from spendloom.plans.sourcing.fan_out import (
    s2c_join_audit,
    s2c_supplier_counts,
    s2c_table_shapes,
)
from spendloom.plans.sourcing.opportunities import sourcing_opportunities
from spendloom.plans.sourcing.realization import savings_realization
from spendloom.plans.sourcing.savings import (
    incumbent_retention,
    savings_benchmarks,
    savings_outlier_projects,
)
from spendloom.plans.spend.audits import (
    duplicate_invoices,
    spend_amount_outliers,
    spend_audit_sample,
    spend_quality_funnel,
)
from spendloom.plans.spend.clients import (
    off_contract_spend,
    po_coverage,
    supplier_churn,
)
from spendloom.plans.spend.markets import (
    approx_spend_quantiles,
    market_concentration,
    spend_hierarchy_totals,
)
from spendloom.plans.spend.top_suppliers import (
    category_pareto,
    client_tail_spend,
    pareto_after_aliases,
    pareto_by_amount,
    top_spend_report,
)
from spendloom.plans.staging.orders import po_facts
from spendloom.plans.staging.requisitions import pr_facts
from spendloom.plans.staging.sourcing import s2c_facts
from spendloom.plans.staging.spend import spend_facts
from spendloom.plans.suppliers.alias_links import (
    alias_chain_resolution,
    alias_conflicts,
    supplier_families,
)
from spendloom.plans.suppliers.overview import supplier_overview
from spendloom.plans.suppliers.spellings import (
    clean_suppliers,
    normalize_suppliers,
    screen_supplier_names,
    similar_supplier_names,
)
from spendloom.streaming.bursts import stream_po_bursts
from spendloom.streaming.orders import (
    stream_po_conversion,
    stream_po_daily_volume,
    stream_po_dedup,
)
from spendloom.streaming.requisitions import stream_pr_line_match, stream_pr_pareto
from spendloom.streaming.spend import stream_spend_metrics
from spendloom.streaming.suppliers import stream_source_presence

JOBS = {
    "staging": (
        spend_facts,
        po_facts,
        pr_facts,
        s2c_facts,
    ),
    "scorecard": (
        supplier_scorecard,
        full_refresh,
        refresh_catalog,
        refresh_warehouse,
        scorecard_findings,
        supplier_spine,
        spend_metrics,
        s2c_metrics,
        s2c_cohort_metrics,
        award_rate,
        po_metrics,
        pr_metrics,
        scorecard_shortlist,
        scorecard_changes,
        scorecard_spend_bridge,
    ),
    "spend": (
        top_spend_report,
        pareto_by_amount,
        pareto_after_aliases,
        category_pareto,
        spend_quality_funnel,
        duplicate_invoices,
        spend_amount_outliers,
        spend_hierarchy_totals,
        market_concentration,
        client_tail_spend,
        supplier_churn,
        off_contract_spend,
        approx_spend_quantiles,
        spend_audit_sample,
        po_coverage,
    ),
    "orders": (
        pareto_threshold_sweep,
        convert_currency,
        fx_month_end_rates,
        fx_restatement,
        fx_coverage_gaps,
        po_dedup_loss,
        po_monthly_trend,
        approx_supplier_reach,
        approx_frequent_suppliers,
        pareto_by_count,
    ),
    "requisitions": (
        pr_supplier_ranking,
        pr_header_preview,
        pr_reconciliation,
        pr_to_po_lead_time,
    ),
    "sourcing": (
        s2c_supplier_counts,
        s2c_table_shapes,
        s2c_join_audit,
        sourcing_funnel,
        incumbent_retention,
        savings_benchmarks,
        savings_outlier_projects,
        supplier_head_to_head,
        supplier_contact_directory,
        supplier_win_rank,
        uncontested_awards,
        sourcing_opportunities,
        savings_realization,
    ),
    "suppliers": (
        normalize_suppliers,
        screen_supplier_names,
        alias_conflicts,
        supplier_overview,
        alias_chain_resolution,
        supplier_families,
        similar_supplier_names,
        clean_suppliers,
    ),
    "profile": (source_column_profile,),
    "loads": (
        po_lines_upsert,
        project_status_history,
        supplier_master_merge,
        spend_cut_incremental,
        po_month_backfill,
        source_archive,
        removed_client_purge,
        load_spend_extracts,
        load_requisition_extracts,
    ),
    "streaming": (
        stream_spend_metrics,
        stream_po_conversion,
        stream_po_dedup,
        stream_po_daily_volume,
        stream_po_bursts,
        stream_pr_line_match,
        stream_pr_pareto,
        stream_source_presence,
    ),
    "models": (
        award_prediction,
        savings_rate_prediction,
        supplier_category_prediction,
        alias_suggestions,
        supplier_segments,
        supplier_recommendations,
        category_spend_forecast,
        supplier_entity_resolution,
    ),
}
