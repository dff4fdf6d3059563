"""Jobs under test, by name."""

from adlens.plans import (classifieds, features, history, incremental, jobboard, offers, overview, pages, pipelines,
                          skills, text, trends, walks)

JOBS = {
    "classifieds_sector_report": classifieds.classifieds_sector_report,
    "enriched_ad_snapshots": classifieds.enriched_ad_snapshots,
    "classifieds_vacancies": classifieds.classifieds_vacancies,
    "ad_category_flags": classifieds.ad_category_flags,
    "classifieds_value_frequencies": classifieds.classifieds_value_frequencies,
    "ad_daily_profile": classifieds.ad_daily_profile,
    "description_translations": classifieds.description_translations,
    "translation_backlog": classifieds.translation_backlog,
    "job_history_union": jobboard.job_history_union,
    "job_text_flags": jobboard.job_text_flags,
    "job_experience_range": jobboard.job_experience_range,
    "job_vacancy_count": jobboard.job_vacancy_count,
    "job_first_slots": jobboard.job_first_slots,
    "job_location_assign": jobboard.job_location_assign,
    "job_days_posted": jobboard.job_days_posted,
    "requirements_packing": jobboard.requirements_packing,
    "category_map_resolve": jobboard.category_map_resolve,
    "job_category_recode": jobboard.job_category_recode,
    "role_industry_dummies": jobboard.role_industry_dummies,
    "job_daily_nonnull_counts": jobboard.job_daily_nonnull_counts,
    "job_daily_mean_std": jobboard.job_daily_mean_std,
        "recent_subregions": incremental.recent_subregions,
        "changed_sector_groups": incremental.changed_sector_groups,
        "sector_group_watermarks": incremental.sector_group_watermarks,
        "classifieds_revisit_due": incremental.classifieds_revisit_due,
        "job_revisit_due": incremental.job_revisit_due,
        "job_index_watermark": incremental.job_index_watermark,
        "work_list_slice": incremental.work_list_slice,
        "collection_run_stats": incremental.collection_run_stats,
        "normalized_requirements": text.normalized_requirements,
        "requirement_tokens": text.requirement_tokens,
        "requirement_term_counts": text.requirement_term_counts,
        "requirement_bigram_counts": text.requirement_bigram_counts,
        "top_terms_per_ad": text.top_terms_per_ad,
        "top_nouns_per_ad": text.top_nouns_per_ad,
        "top_noun_bigrams_per_ad": text.top_noun_bigrams_per_ad,
        "job_skill_scores": text.job_skill_scores,
        "role_term_weights": text.role_term_weights,
        "role_keywords": text.role_keywords,
        "sitemap_region_counts": pages.sitemap_region_counts,
        "subregion_sector_counts": pages.subregion_sector_counts,
        "listing_ad_cards": pages.listing_ad_cards,
        "ad_page_attributes": pages.ad_page_attributes,
        "ad_page_details": pages.ad_page_details,
        "job_search_cards": pages.job_search_cards,
        "job_page_details": pages.job_page_details,
        "page_fetch_status": pages.page_fetch_status,
        "listing_page_urls": pages.listing_page_urls,
        "search_next_links": pages.search_next_links,
        "listing_pages_until_watermark": pages.listing_pages_until_watermark,
        "ingest_delta_by_group": pages.ingest_delta_by_group,
        "ad_lifetimes": trends.ad_lifetimes,
        "job_applicant_growth": trends.job_applicant_growth,
        "sector_daily_shares": trends.sector_daily_shares,
        "poster_activity": trends.poster_activity,
        "regional_vacancy_share": trends.regional_vacancy_share,
        "ad_snapshot_page_insert": pipelines.ad_snapshot_page_insert,
        "next_fetch_urls": pipelines.next_fetch_urls,
        "listing_walk_urls": walks.listing_walk_urls,
        "job_search_walk": walks.job_search_walk,
        "job_feature_table": features.job_feature_table,
        "ad_version_history": history.ad_version_history,
        "vacancy_duration_curve": history.vacancy_duration_curve,
        "collection_coverage": history.collection_coverage,
        "snapshot_competition": history.snapshot_competition,
        "demand_shifts": history.demand_shifts,
        "pay_by_occupation": offers.pay_by_occupation,
        "applicant_forecast": offers.applicant_forecast,
        "distinct_vacancies": offers.distinct_vacancies,
        "seeker_vacancy_matches": offers.seeker_vacancy_matches,
        "market_overview": overview.market_overview,
        "skill_demand_trends": skills.skill_demand_trends,
        "classifieds_skill_demand": skills.classifieds_skill_demand,
}
