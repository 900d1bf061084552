"""The reference SQL of the jobs (DuckDB dialect, input tables as views by name): for each
job name, its SQL, the tables it reads and the job that it states."""

from __future__ import annotations

from dunlin.plans import cdc, clickstream, portfolio, pricing, profiling, quality
from dunlin.streaming import jobs as streams

RATES = ["mortality_rates", "illness_rates", "expense_loadings"]
PRODUCT = RATES + ["supplied_premiums"]
PORTFOLIO = PRODUCT + ["policy_holders", "policies", "claims"]

CHECKS = {
    "decrement_rates": (pricing.DECREMENT_RATES_SQL, PRODUCT, pricing.decrement_rates_job),
    "life_table": (pricing.LIFE_TABLE_SQL, PRODUCT, pricing.life_table_job),
    "pricing_factors": (pricing.PRICING_FACTORS_SQL, PRODUCT, pricing.pricing_factors_job),
    "premium_components": (pricing.PREMIUM_COMPONENTS_SQL, PRODUCT, pricing.premium_components_job),
    "gross_premium": (pricing.GROSS_PREMIUM_SQL, PRODUCT, pricing.gross_premium_job),
    "cash_value_base": (pricing.CASH_VALUE_BASE_SQL, PRODUCT, pricing.cash_value_base_job),
    "cash_value_premium": (pricing.CASH_VALUE_PREMIUM_SQL, PRODUCT, pricing.cash_value_premium_job),
    "cash_value_present_values": (
        pricing.CASH_VALUE_PRESENT_VALUES_SQL, PRODUCT, pricing.cash_value_present_values_job),
    "cash_value_schedule": (pricing.CASH_VALUE_SCHEDULE_SQL, PRODUCT, pricing.cash_value_schedule_job),
    "reserve_present_values": (pricing.RESERVE_PRESENT_VALUES_SQL, PRODUCT, pricing.reserve_present_values_job),
    "modified_net_premium": (pricing.MODIFIED_NET_PREMIUM_SQL, PRODUCT, pricing.modified_net_premium_job),
    "reserve_schedule": (pricing.RESERVE_SCHEDULE_SQL, PRODUCT, pricing.reserve_schedule_job),
    "product_actuarial_table": (pricing.PRODUCT_ACTUARIAL_TABLE_SQL, PRODUCT, pricing.product_actuarial_table_job),
    "cell_schedule": (pricing.CELL_SCHEDULE_SQL, PRODUCT, pricing.cell_schedule_job),
    "grouped_mean": (profiling.GROUPED_MEAN_SQL, ["cross_sell_leads"], profiling.grouped_mean_job),
    "grouped_median": (profiling.GROUPED_MEDIAN_SQL, ["cross_sell_leads"], profiling.grouped_median_job),
    "value_counts": (profiling.VALUE_COUNTS_SQL, ["cross_sell_leads"], profiling.value_counts_job),
    "categorical_profile": (profiling.CATEGORICAL_PROFILE_SQL, ["cross_sell_leads"], profiling.categorical_profile_job),
    "client_rekey_collisions": (quality.CLIENT_REKEY_COLLISIONS_SQL, ["policy_holders"], quality.client_rekey_job),
    "numeric_profile": (profiling.NUMERIC_PROFILE_SQL, ["cross_sell_leads"], profiling.numeric_profile_job),
    "missing_profile": (profiling.MISSING_PROFILE_SQL, ["cross_sell_leads"], profiling.missing_profile_job),
    "boxplot_stats": (profiling.BOXPLOT_STATS_SQL, ["cross_sell_leads"], profiling.boxplot_job),
    "iqr_outlier_filter": (profiling.IQR_OUTLIER_FILTER_SQL, ["cross_sell_leads"], profiling.iqr_outlier_job),
    "crosstab_normalized": (profiling.CROSSTAB_NORMALIZED_SQL, ["cross_sell_leads"], profiling.crosstab_job),
    "class_share_ranking": (profiling.CLASS_SHARE_RANKING_SQL, ["cross_sell_leads"], profiling.class_share_ranking_job),
    "head_tail": (profiling.HEAD_TAIL_SQL, ["cross_sell_leads"], profiling.head_tail_job),
    "distinct_values": (profiling.DISTINCT_VALUES_SQL, ["cross_sell_leads"], profiling.distinct_values_job),
    "encode_categories": (profiling.ENCODE_CATEGORIES_SQL, ["cross_sell_leads"], profiling.encode_categories_job),
    "feature_label_split": (profiling.FEATURE_LABEL_SPLIT_SQL, ["cross_sell_leads"], profiling.feature_label_job),
    "correlation_matrix": (profiling.CORRELATION_MATRIX_SQL, ["cross_sell_leads"], profiling.correlation_matrix_job),
    "target_correlation_ranking": (
        profiling.TARGET_CORRELATION_RANKING_SQL, ["cross_sell_leads"], profiling.target_correlation_job),
    "id_card_audit": (quality.ID_CARD_AUDIT_SQL, ["policy_holders"], quality.id_card_audit_job),
    "client_text_audit": (quality.CLIENT_TEXT_AUDIT_SQL, ["policy_holders"], quality.client_text_audit_job),
    "policy_valuation_month": (portfolio.POLICY_VALUATION_MONTH_SQL, PORTFOLIO, portfolio.valuation_month_job),
    "premium_growth": (portfolio.PREMIUM_GROWTH_SQL, PORTFOLIO, portfolio.premium_growth_job),
    "first_year_premium_share": (
        portfolio.FIRST_YEAR_PREMIUM_SHARE_SQL, PORTFOLIO, portfolio.first_year_premium_share_job),
    "new_business_avg_premium": (
        portfolio.NEW_BUSINESS_AVG_PREMIUM_SQL, PORTFOLIO, portfolio.new_business_avg_premium_job),
    "claim_incidence": (portfolio.CLAIM_INCIDENCE_SQL, PORTFOLIO, portfolio.claim_incidence_job),
    "new_business_margin": (portfolio.NEW_BUSINESS_MARGIN_SQL, PORTFOLIO, portfolio.new_business_margin_job),
    "high_net_worth_share": (portfolio.HIGH_NET_WORTH_SHARE_SQL, PORTFOLIO, portfolio.high_net_worth_share_job),
    "regional_summary": (portfolio.REGIONAL_SUMMARY_SQL, PORTFOLIO, portfolio.regional_summary_job),
    "log_json_quarantine": (clickstream.LOG_JSON_QUARANTINE_SQL, ["app_log"], clickstream.json_quarantine_job),
    "log_time_normalize": (clickstream.LOG_TIME_NORMALIZE_SQL, ["app_log"], clickstream.time_normalize_job),
    "daily_log_calendar": (clickstream.DAILY_LOG_CALENDAR_SQL, ["app_log"], clickstream.daily_calendar_job),
    "device_shard_load": (clickstream.DEVICE_SHARD_LOAD_SQL, ["app_log"], clickstream.shard_load_job),
    "latest_app_version": (clickstream.LATEST_APP_VERSION_SQL, ["app_log"], clickstream.app_version_job),
    "visitor_flag_repair": (clickstream.VISITOR_FLAG_REPAIR_SQL, ["app_log"], streams.visitor_flag_repair_job),
    "log_error_split": (clickstream.LOG_ERROR_SPLIT_SQL, ["app_log"], clickstream.error_split_job),
    "log_start_split": (clickstream.LOG_START_SPLIT_SQL, ["app_log"], clickstream.start_split_job),
    "log_page_split": (clickstream.LOG_PAGE_SPLIT_SQL, ["app_log"], clickstream.page_split_job),
    "log_display_split": (clickstream.LOG_DISPLAY_SPLIT_SQL, ["app_log"], clickstream.display_split_job),
    "log_action_split": (clickstream.LOG_ACTION_SPLIT_SQL, ["app_log"], clickstream.action_split_job),
    "day_bucket_archive": (clickstream.DAY_BUCKET_ARCHIVE_SQL, ["app_log"], streams.day_bucket_archive_job),
    "cdc_capture": (cdc.CDC_CAPTURE_SQL, ["db_changes"], streams.cdc_capture_job),
    "comment_table_extract": (cdc.COMMENT_TABLE_EXTRACT_SQL, ["db_changes"], cdc.comment_extract_job),
    "cdc_envelope_slim": (cdc.CDC_ENVELOPE_SLIM_SQL, ["rule_changes"], cdc.envelope_slim_job),
    "dim_table_lifecycle": (cdc.DIM_TABLE_LIFECYCLE_SQL, ["rule_changes"], cdc.dim_table_lifecycle_job),
    "routing_rule_state": (cdc.ROUTING_RULE_STATE_SQL, ["rule_changes"], cdc.routing_rule_state_job),
    "row_change_filter": (cdc.ROW_CHANGE_FILTER_SQL, ["row_change_feed"], streams.row_change_filter_job),
    "cash_value_premium_check": (pricing.CASH_VALUE_PREMIUM_CHECK_SQL, PRODUCT, pricing.cash_value_premium_check_job),
    "rate_basis_load": (pricing.RATE_BASIS_LOAD_SQL, ["mortality_rates", "illness_rates"], pricing.rate_basis_job),
    "dim_upsert": (cdc.DIM_UPSERT_SQL, ["db_changes", "rule_changes"], streams.dim_sync_job),
    "cdc_topic_router": (cdc.CDC_TOPIC_ROUTER_SQL, ["db_changes", "rule_changes"], cdc.topic_router_job),
    "dim_lookup": (cdc.DIM_LOOKUP_SQL, ["db_changes", "rule_changes"], streams.dim_lookup_job),
    "dim_delete_keys": (cdc.DIM_DELETE_KEYS_SQL, ["db_changes", "rule_changes"], streams.dim_delete_keys_job),
    "comment_fact_enrichment": (
        cdc.COMMENT_FACT_ENRICHMENT_SQL, ["db_changes", "rule_changes"], streams.comment_fact_job),
    "cdc_audit_upsert": (cdc.CDC_AUDIT_UPSERT_SQL, ["db_changes"], streams.cdc_audit_job),
    "log_fanout": (clickstream.LOG_FANOUT_SQL, ["app_log"], streams.log_fanout_job),
    "claim_amount_statements": (quality.CLAIM_AMOUNT_STATEMENTS_SQL, ["claims"], quality.claim_statements_job),
    "policy_valuation_history": (portfolio.POLICY_VALUATION_HISTORY_SQL, PORTFOLIO, portfolio.valuation_history_job),
    "monthly_kpi_publish": (portfolio.MONTHLY_KPI_PUBLISH_SQL, PORTFOLIO, portfolio.publish_month),
    "log_arrival_lateness": (clickstream.LOG_ARRIVAL_LATENESS_SQL, ["app_log"], clickstream.arrival_lateness_job),
    "claim_quality_audit": (quality.CLAIM_QUALITY_AUDIT_SQL, ["claims", "policies"], quality.claim_quality_job),
}

ORACLES = {name: sql for name, (sql, _, _) in CHECKS.items()}
TABLES = {name: tables for name, (_, tables, _) in CHECKS.items()}
JOBS = {name: job for name, (_, _, job) in CHECKS.items()}
