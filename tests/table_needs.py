"""Table dependencies of each named query, which must run on a folder containing only those tables."""

from __future__ import annotations

from pathlib import Path

from jobloom.sources.schemas import TABLE_SCHEMAS

QUERIES_BY_TABLES = {
    "search_pages detail_pages seen_urls skill_keywords": "scrape_new_postings",
    "detail_pages seen_urls raw_postings jobs": "reconcile_crawl_ledger",
    "search_pages seen_urls": "discover_posting_links",
    "search_pages": "crawl_page_coverage",
    "detail_pages": """
        classify_page_fetches description_plain_text classify_level_and_setup posting_field_shapes stream_crawl_health
    """,
    "detail_pages skill_keywords": "extract_posting_records detect_required_skills",
    "raw_postings fx_rates": """
        clean_postings validate_raw_postings exchange_rates_in_use cleaning_summary stream_pay_alerts
    """,
    "raw_postings": """
        land_raw_dumps repeated_posting_audit salary_with_fallback_rates posting_countries_long posting_skills_long
        stream_first_postings stream_monthly_skill_demand
    """,
    "fx_rates jobs": "revalue_foreign_pay",
    "raw_postings fx_rates jobs companies skills locations job_skills job_locations": """
        load_warehouse publish_serving_layer
    """,
    "raw_postings companies skills locations": "merge_dimensions",
    "raw_postings jobs skills locations job_skills job_locations": "replace_bridge_rows",
    "raw_postings jobs companies skills locations": "load_statistics",
    "skill_keywords jobs skills job_skills": "retag_skills_backfill",
    "jobs skills": "suggest_skill_keywords",
    "jobs companies skills locations job_skills job_locations": """
        warehouse_integrity_audit warehouse_profile dashboard_summary filter_choices company_scorecard
        company_drill_through sliced_report_measures curate_warehouse create_analytic_views export_star_schema
        export_dashboard_json exploration_report bi_report_datasets executive_insights
    """,
    "jobs companies locations": "jobs_enriched",
    "jobs companies skills locations job_skills": "job_browser_rows",
    "jobs skills job_skills": """
        skill_demand salary_by_skill skill_pay_premium skill_demand_vs_pay skill_stack_uplift frequent_skill_sets
        skill_learning_order adjusted_skill_premiums skill_profile_segments
    """,
    "jobs locations job_locations": "country_demand cross_filter_kpis approx_employers_by_country_month",
    "jobs": """
        category_distributions level_mix_matrix salary_statistics salary_by_experience level_pay_ladder
        salary_box_by_level outlier_effect_by_level experience_pay_correlation salary_histogram salary_bands
        date_dimension postings_month_over_month monthly_postings_by_level open_postings_by_day snapshot_age_profile
        approx_frequent_titles infer_experience_level
    """,
    "locations job_locations": "geographic_concentration",
    "skills job_skills": "skill_cooccurrence skill_cooccurrence_matrix",
    "jobs companies": """
        top_companies_with_pay top_paying_companies top_companies_by_level employer_concentration job_search
        implausible_pay_review repost_pairs repost_clusters employer_alias_groups
    """,
    "jobs skills locations job_skills job_locations": """
        cross_filter_top_skills approx_pay_quantiles sliced_skill_shares
    """,
    "companies": "similar_employer_names",
    "jobs job_skills job_locations": "estimate_undisclosed_pay",
    "detail_pages seen_urls fx_rates skill_keywords": "stream_pages_to_warehouse",
    "search_pages detail_pages seen_urls": "stream_crawl_backlog",
}


def link_required_tables(query: str, source_folder: str, target_folder: Path) -> str:
    """Symlink the query's required tables into an empty ``target_folder``; unlisted queries get all tables."""
    dependencies = (
        tables.split()
        for tables, queries in QUERIES_BY_TABLES.items()
        if query in queries.split()
    )
    for table in next(dependencies, TABLE_SCHEMAS):
        (target_folder / f"{table}.parquet").symlink_to(
            Path(source_folder, f"{table}.parquet").resolve()
        )
    return str(target_folder)
