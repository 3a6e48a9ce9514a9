"""Index of the DuckDB reference SQL kept beside each operator, by job name.

Each statement reads the tables as views named after them and states what the
job of the same name returns with its default arguments.
"""

from harvestry.operators import catalog, freshness, search
from harvestry.sources import listings, payloads

REFERENCE_SQL = {
    "source_resolve": catalog.SOURCE_RESOLVE_SQL,
    "vacancy_delete": catalog.VACANCY_DELETE_SQL,
    "queue_ack": catalog.QUEUE_ACK_SQL,
    "source_mark_scanning": catalog.SOURCE_MARK_SCANNING_SQL,
    "source_register": catalog.SOURCE_REGISTER_SQL,
    "catalog_constraint_check": catalog.CATALOG_CONSTRAINT_CHECK_SQL,
    "sources_stale": freshness.SOURCES_STALE_SQL,
    "queue_claim": freshness.QUEUE_CLAIM_SQL,
    "refresh_claim": freshness.REFRESH_CLAIM_SQL,
    "queue_drain_rounds": freshness.QUEUE_DRAIN_ROUNDS_SQL,
    "search_time_window": search.SEARCH_TIME_WINDOW_SQL,
    "search_dimension_sets": search.SEARCH_DIMENSION_SETS_SQL,
    "search_salary_flags": search.SEARCH_SALARY_FLAGS_SQL,
    "vacancy_search": search.VACANCY_SEARCH_SQL,
    "search_named_results": search.SEARCH_NAMED_RESULTS_SQL,
    "dimension_list": search.DIMENSION_LIST_SQL,
    "skill_demand": search.SKILL_DEMAND_SQL,
    "employer_postings": search.EMPLOYER_POSTINGS_SQL,
    "relevance_filter": search.RELEVANCE_FILTER_SQL,
    "relevance_prune": search.RELEVANCE_PRUNE_SQL,
    "clean_text": search.CLEAN_TEXT_SQL,
    "experience_years": search.EXPERIENCE_YEARS_SQL,
    "payload_redelivery_dedup": payloads.PAYLOAD_REDELIVERY_DEDUP_SQL,
    "latest_detail_payloads": payloads.LATEST_DETAIL_PAYLOADS_SQL,
    "page_build_id": listings.PAGE_BUILD_ID_SQL,
}
