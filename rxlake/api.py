"""Public API for all jobs and reports. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from rxlake.plans.forecasting.quantiles import forecast_cost_quantiles
from rxlake.plans.ingest.incremental import (
    incremental_month_load,
    merge_hospital_revisions,
)
from rxlake.plans.ingest.jobs import (
    feed_file_audit,
    ingest_epd,
    ingest_pca,
    ingest_scmd,
    required_columns_check,
)
from rxlake.plans.ingest.landed import (
    ingest_feed_files,
    ingest_run_ledger,
    sync_landed_files,
)
from rxlake.plans.ingest.source_tables import import_source_tables
from rxlake.plans.lookups.crosswalk import (
    crosswalk_history,
    product_code_families,
    rank_releases,
    release_priority_pick,
    resolve_bnf_codes,
    resolve_snomed_codes,
    supersession_chains,
)
from rxlake.plans.lookups.files import (
    detect_code_column,
    load_crosswalk_workbooks,
    load_hierarchy_files,
    load_trust_files,
    normalize_file_headers,
    read_lookup_csv,
    resolve_mapping_files,
)
from rxlake.plans.quality.derived_tables import (
    mapping_coverage,
    orphan_codes,
    quality_assessment,
    quality_report,
)
from rxlake.plans.quality.raw_feeds import (
    approx_column_cardinality,
    approx_numeric_profile,
    approx_practice_reach,
    coherence_check,
    column_cardinality,
    domain_check,
    feed_duplicates,
    feed_missingness,
    hospital_cost_spikes,
    late_line_report,
    measure_sign_check,
    month_parse_check,
    numeric_profile,
)
from rxlake.plans.reports.costs import (
    feed_correlations,
    hierarchy_cost_rollup,
    hospital_cost_by_chapter,
    monthly_totals,
    prescribed_vs_dispensed,
    product_feed_correlations,
    regional_cost_and_shortage,
    top_chapter_drilldown,
    top_chapters_by_feed,
    top_hospital_boards,
)
from rxlake.plans.reports.growth import cost_growth_drivers
from rxlake.plans.series.analysis import (
    adf_test,
    demand_clusters,
    kpss_test,
    lag_features,
    monthly_cost_series,
    national_decomposition,
    national_stationarity,
    rolling_features,
    rolling_stats,
    seasonal_decompose,
    trend_calendar_features,
)
from rxlake.plans.shortages.early_warning import (
    explain_shortage_risk,
    local_shortage_signals,
    shortage_risk_scores,
    shortage_watchlist,
    signal_track_record,
)
from rxlake.plans.shortages.impact import (
    practice_shortage_exposure,
    product_shortage_ranking,
    shortage_cost_pivot,
    shortage_episodes,
    shortage_excess_cost,
    shortage_kpis,
    shortage_presentation_panel,
    shortage_substitution,
    supplier_concentration,
)
from rxlake.plans.warehouse.audits import (
    backfill_progress,
    care_board_geography,
    clean_product_dimension,
    cleaning_step_audit,
    product_code_universe,
    product_level_crosstab,
    short_product_codes,
    unclassified_products,
    unmapped_code_impact,
)
from rxlake.plans.warehouse.stages import (
    build_product_dimension,
    clean_facts,
    full_refresh,
    map_primary_care,
    map_secondary_care,
    unmapped_records,
)
from rxlake.streaming.feed_streams import (
    stream_drop_resent_lines,
    stream_file_quality,
    stream_ingest_epd,
    stream_shortage_monitor,
)

__all__ = [
    "adf_test",
    "approx_column_cardinality",
    "approx_numeric_profile",
    "approx_practice_reach",
    "backfill_progress",
    "build_product_dimension",
    "care_board_geography",
    "clean_facts",
    "clean_product_dimension",
    "cleaning_step_audit",
    "coherence_check",
    "column_cardinality",
    "cost_growth_drivers",
    "crosswalk_history",
    "demand_clusters",
    "detect_code_column",
    "domain_check",
    "explain_shortage_risk",
    "feed_correlations",
    "feed_duplicates",
    "feed_file_audit",
    "feed_missingness",
    "forecast_cost_quantiles",
    "full_refresh",
    "hierarchy_cost_rollup",
    "hospital_cost_by_chapter",
    "hospital_cost_spikes",
    "import_source_tables",
    "incremental_month_load",
    "ingest_epd",
    "ingest_feed_files",
    "ingest_pca",
    "ingest_run_ledger",
    "ingest_scmd",
    "kpss_test",
    "lag_features",
    "late_line_report",
    "load_crosswalk_workbooks",
    "load_hierarchy_files",
    "load_trust_files",
    "local_shortage_signals",
    "map_primary_care",
    "map_secondary_care",
    "mapping_coverage",
    "measure_sign_check",
    "merge_hospital_revisions",
    "month_parse_check",
    "monthly_cost_series",
    "monthly_totals",
    "national_decomposition",
    "national_stationarity",
    "normalize_file_headers",
    "numeric_profile",
    "orphan_codes",
    "practice_shortage_exposure",
    "prescribed_vs_dispensed",
    "product_code_families",
    "product_code_universe",
    "product_feed_correlations",
    "product_level_crosstab",
    "product_shortage_ranking",
    "quality_assessment",
    "quality_report",
    "rank_releases",
    "read_lookup_csv",
    "regional_cost_and_shortage",
    "release_priority_pick",
    "required_columns_check",
    "resolve_bnf_codes",
    "resolve_mapping_files",
    "resolve_snomed_codes",
    "rolling_features",
    "rolling_stats",
    "seasonal_decompose",
    "short_product_codes",
    "shortage_cost_pivot",
    "shortage_episodes",
    "shortage_excess_cost",
    "shortage_kpis",
    "shortage_presentation_panel",
    "shortage_risk_scores",
    "shortage_substitution",
    "shortage_watchlist",
    "signal_track_record",
    "stream_drop_resent_lines",
    "stream_file_quality",
    "stream_ingest_epd",
    "stream_shortage_monitor",
    "supersession_chains",
    "supplier_concentration",
    "sync_landed_files",
    "top_chapter_drilldown",
    "top_chapters_by_feed",
    "top_hospital_boards",
    "trend_calendar_features",
    "unclassified_products",
    "unmapped_code_impact",
    "unmapped_records",
]
