"""Run one job from the command line.

    python -m dunlin JOB DATA_DIR [--out PATH] [--work FOLDER] [--master URL] [--show N]

DATA_DIR holds the input tables as ``<table>.parquet``.  With ``--out`` the job's result is
written there as parquet; otherwise its first rows are printed.  ``python -m dunlin
--list`` names the jobs.
"""

from __future__ import annotations

import argparse
from inspect import signature

from dunlin.plans import cdc, clickstream, portfolio, pricing, profiling, quality
from dunlin.session import build_session
from dunlin.streaming import jobs as streams

JOBS = {
    "rate_basis_load": pricing.rate_basis_job,
    "decrement_rates": pricing.decrement_rates_job,
    "life_table": pricing.life_table_job,
    "pricing_factors": pricing.pricing_factors_job,
    "premium_components": pricing.premium_components_job,
    "gross_premium": pricing.gross_premium_job,
    "cash_value_base": pricing.cash_value_base_job,
    "cash_value_premium": pricing.cash_value_premium_job,
    "cash_value_premium_check": pricing.cash_value_premium_check_job,
    "cash_value_present_values": pricing.cash_value_present_values_job,
    "cash_value_schedule": pricing.cash_value_schedule_job,
    "reserve_present_values": pricing.reserve_present_values_job,
    "modified_net_premium": pricing.modified_net_premium_job,
    "reserve_schedule": pricing.reserve_schedule_job,
    "product_actuarial_table": pricing.product_actuarial_table_job,
    "cell_schedule": pricing.cell_schedule_job,
    "policy_valuation_month": portfolio.valuation_month_job,
    "policy_valuation_history": portfolio.valuation_history_job,
    "premium_growth": portfolio.premium_growth_job,
    "first_year_premium_share": portfolio.first_year_premium_share_job,
    "new_business_avg_premium": portfolio.new_business_avg_premium_job,
    "claim_incidence": portfolio.claim_incidence_job,
    "new_business_margin": portfolio.new_business_margin_job,
    "high_net_worth_share": portfolio.high_net_worth_share_job,
    "regional_summary": portfolio.regional_summary_job,
    "monthly_kpi_publish": portfolio.publish_month,
    "log_json_quarantine": clickstream.json_quarantine_job,
    "log_time_normalize": clickstream.time_normalize_job,
    "daily_log_calendar": clickstream.daily_calendar_job,
    "device_shard_load": clickstream.shard_load_job,
    "latest_app_version": clickstream.app_version_job,
    "day_bucket_archive": streams.day_bucket_archive_job,
    "visitor_flag_repair": streams.visitor_flag_repair_job,
    "log_error_split": clickstream.error_split_job,
    "log_start_split": clickstream.start_split_job,
    "log_display_split": clickstream.display_split_job,
    "log_action_split": clickstream.action_split_job,
    "log_page_split": clickstream.page_split_job,
    "log_fanout": streams.log_fanout_job,
    "cdc_capture": streams.cdc_capture_job,
    "cdc_envelope_slim": cdc.envelope_slim_job,
    "row_change_filter": streams.row_change_filter_job,
    "cdc_audit_upsert": streams.cdc_audit_job,
    "routing_rule_state": cdc.routing_rule_state_job,
    "dim_table_lifecycle": cdc.dim_table_lifecycle_job,
    "dim_upsert": streams.dim_sync_job,
    "cdc_topic_router": cdc.topic_router_job,
    "comment_table_extract": cdc.comment_extract_job,
    "comment_fact_enrichment": streams.comment_fact_job,
    "dim_lookup": streams.dim_lookup_job,
    "dim_delete_keys": streams.dim_delete_keys_job,
    "scenario_premiums": pricing.scenario_premiums_job,
    "policy_event_timeline": portfolio.policy_events_job,
    "policy_persistency": portfolio.persistency_job,
    "cart_add_user_window": streams.cart_add_job,
    "channel_traffic_daily": clickstream.channel_traffic_job,
    "dim_table_inventory": streams.dim_inventory_job,
    "user_version_history": cdc.user_history_job,
    "daily_order_revenue": cdc.daily_revenue_job,
    "brand_rating_summary": cdc.brand_ratings_job,
    "head_tail": profiling.head_tail_job,
    "numeric_profile": profiling.numeric_profile_job,
    "missing_profile": profiling.missing_profile_job,
    "categorical_profile": profiling.categorical_profile_job,
    "distinct_values": profiling.distinct_values_job,
    "value_counts": profiling.value_counts_job,
    "crosstab_normalized": profiling.crosstab_job,
    "class_share_ranking": profiling.class_share_ranking_job,
    "grouped_median": profiling.grouped_median_job,
    "grouped_mean": profiling.grouped_mean_job,
    "boxplot_stats": profiling.boxplot_job,
    "iqr_outlier_filter": profiling.iqr_outlier_job,
    "encode_categories": profiling.encode_categories_job,
    "correlation_matrix": profiling.correlation_matrix_job,
    "target_correlation_ranking": profiling.target_correlation_job,
    "feature_label_split": profiling.feature_label_job,
    "response_model": profiling.response_model_job,
    "client_text_audit": quality.client_text_audit_job,
    "client_rekey_collisions": quality.client_rekey_job,
    "id_card_audit": quality.id_card_audit_job,
    "claim_amount_statements": quality.claim_statements_job,
    "log_arrival_lateness": clickstream.arrival_lateness_job,
    "claim_quality_audit": quality.claim_quality_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dunlin", description="Run one dunlin job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of the input tables")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--work", help="lasting folder of a stream job, which then goes on where it stopped")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job from --list and the folder of the input tables")
    spark = build_session(app_name=f"dunlin-{args.job}", master=args.master)
    if args.work and "work_dir" not in signature(JOBS[args.job]).parameters:
        parser.error("--work is for stream jobs")
    result = JOBS[args.job](spark, args.data_dir, **({"work_dir": args.work} if args.work else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
