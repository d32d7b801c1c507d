"""One entry point per analysis: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  Jobs that
store results write catalog tables (see ``sources.catalog``) and return what
was stored; the others return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from incidentkit.plans import (
    adjusted,
    approx,
    arrivals,
    classifier,
    completion,
    dimensions,
    dossiers,
    links,
    names,
    outbreaks,
    panel,
    profile,
    quality,
    rates,
    repeats,
    revisions,
    seasonal,
    seasonality,
    victims,
    vintages,
)
from incidentkit.plans.incidents import dedup_incidents as _dedup
from incidentkit.session import ensure_checkpoint_dir, source_tag
from incidentkit.sources import catalog
from incidentkit.sources.files import (
    read_incidents_raw,
    read_participants,
    read_population,
    read_states,
    read_victim_tables,
    tagged_victims,
)
from incidentkit.storage import loading, maintenance
from incidentkit.streaming import jobs as stream_jobs
from incidentkit.sources.schema import DEFAULT_STATE, DEFAULT_YEARS, VICTIM_TABLES

INCIDENTS_TABLE = "incidents"
STATE_COUNTS_TABLE = "state_counts"
#: The last download that users of the data work with.
SNAPSHOT_DAY = dt.date(2022, 7, 7)
DERIVED_VICTIMS_TABLE = "derived_victims"
COMPLETED_TABLE = "completed_incidents"
DOSSIER_TABLE = "incident_dossiers"
PANEL_TABLE = "state_year_panel"
PANEL_VIEW = "state_year_panel_view"


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated incidents of ``data_dir`` (lazy, not stored)."""
    return _dedup(read_incidents_raw(spark, data_dir))


def _years_frame(spark: SparkSession, years) -> DataFrame:
    return spark.createDataFrame([(int(y),) for y in sorted(set(years))], "year INT")


# --- cleaning -------------------------------------------------------------


def dedup_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated reports and store the cleaned table ``incidents``."""
    return catalog.replace_table(spark, incidents(spark, data_dir), INCIDENTS_TABLE)


# --- profiles -------------------------------------------------------------


def incident_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.incident_listing(incidents(spark, data_dir))


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.date_span(read_incidents_raw(spark, data_dir))


def incidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.incidents_by_year(incidents(spark, data_dir))


def incidents_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.incidents_by_state(incidents(spark, data_dir))


def incidents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.incidents_by_month(incidents(spark, data_dir))


def incidents_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.incidents_by_year_month(incidents(spark, data_dir))


def incidents_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.incidents_by_weekday(incidents(spark, data_dir))


def city_share_window(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    return profile.city_share_window(incidents(spark, data_dir), state)


def city_share_staged(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """City shares with the state total read from the stored ``state_counts``."""
    inc = incidents(spark, data_dir)
    staged = catalog.replace_table(spark, profile.state_counts(inc), STATE_COUNTS_TABLE)
    return profile.city_share_staged(inc, staged, state)


def city_share_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.city_share_all_states(incidents(spark, data_dir))


def avg_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.avg_casualties(incidents(spark, data_dir))


def casualty_totals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.casualty_totals_by_state(incidents(spark, data_dir))


def state_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.state_share_by_year(incidents(spark, data_dir))


def state_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.state_year_change(incidents(spark, data_dir))


def top_cities_by_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return profile.top_cities_by_state(incidents(spark, data_dir), k)


def deadliest_incidents(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return profile.deadliest_incidents(incidents(spark, data_dir), k)


def casualty_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.casualty_histogram(incidents(spark, data_dir))


def leading_state_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.leading_state_by_year(incidents(spark, data_dir))


def cumulative_incidents_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cumulative_incidents_by_state(incidents(spark, data_dir))


def state_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.state_date_range(incidents(spark, data_dir))


def incidents_by_state_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.incidents_by_state_and_month(incidents(spark, data_dir))


# --- lookup and gaps --------------------------------------------------------


def states_without_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.states_without_incidents(
        read_states(spark, data_dir), read_incidents_raw(spark, data_dir)
    )


def states_without_incidents_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.states_without_incidents(
        read_states(spark, data_dir), read_incidents_raw(spark, data_dir), null_aware=False
    )


def missing_states_by_year(
    spark: SparkSession, data_dir: str, years=DEFAULT_YEARS
) -> DataFrame:
    return dimensions.missing_states_by_year(
        read_states(spark, data_dir), read_incidents_raw(spark, data_dir), years
    )


def missing_state_counts(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    return dimensions.missing_state_counts(
        _years_frame(spark, years),
        read_states(spark, data_dir),
        read_incidents_raw(spark, data_dir),
        years,
    )


def lookup_state_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.lookup_state_incident_counts(
        read_states(spark, data_dir), incidents(spark, data_dir)
    )


def unknown_state_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.unknown_state_values(read_states(spark, data_dir), incidents(spark, data_dir))


def normalized_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.normalized_state_counts(
        read_states(spark, data_dir), incidents(spark, data_dir)
    )


# --- panel ----------------------------------------------------------------


def state_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.state_year_summary(incidents(spark, data_dir), read_victim_tables(spark, data_dir))


def state_year_summary_preaggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.state_year_summary_preaggregated(
        incidents(spark, data_dir), read_victim_tables(spark, data_dir)
    )


def zero_fill_rows(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    return panel.zero_fill_rows(
        read_states(spark, data_dir), read_incidents_raw(spark, data_dir), years
    )


def panel_rows(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    """The panel of ``data_dir``, not stored as a table.

    The summary is computed at once and checkpointed, so the reports are read once.
    """
    ensure_checkpoint_dir(spark)
    summary = state_year_summary(spark, data_dir).checkpoint()
    return panel.with_zero_rows(summary, read_states(spark, data_dir), years)


def state_year_panel(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    """Build the panel, store it as ``state_year_panel`` and publish its view.

    The stored table is replaced atomically, so a rerun never duplicates rows
    and a stopped run leaves the previous panel readable.
    """
    stored = catalog.replace_table(spark, panel_rows(spark, data_dir, years), PANEL_TABLE)
    catalog.create_or_replace_view(spark, PANEL_VIEW, PANEL_TABLE)
    return stored


def publish_panel_view(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    """Store the panel and return the rows read through its published view."""
    state_year_panel(spark, data_dir, years)
    return catalog.create_or_replace_view(spark, PANEL_VIEW, PANEL_TABLE)


def refresh_state_year_panel(
    spark: SparkSession, data_dir: str, years=DEFAULT_YEARS
) -> DataFrame:
    """Rebuild the stored panel over every report received so far.

    The whole panel is recomputed from all reports (late ones included) and
    swapped in atomically; a stopped run leaves the previous panel, and the
    next run completes the refresh.  An existing view is redefined in place
    (``ALTER VIEW``), so grants and dependants on it stay; a missing one is
    created.
    """
    stored = catalog.replace_table(spark, panel_rows(spark, data_dir, years), PANEL_TABLE)
    if catalog.table_exists(spark, PANEL_VIEW):
        catalog.alter_view(spark, PANEL_VIEW, PANEL_TABLE)
    else:
        catalog.create_or_replace_view(spark, PANEL_VIEW, PANEL_TABLE)
    return stored


def state_month_panel(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    return panel.state_month_panel(
        incidents(spark, data_dir),
        read_states(spark, data_dir),
        read_victim_tables(spark, data_dir),
        years,
    )


def city_year_panel(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE, years=DEFAULT_YEARS
) -> DataFrame:
    return panel.city_year_panel(incidents(spark, data_dir), state, years)


def panel_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_fanout_check(incidents(spark, data_dir), read_victim_tables(spark, data_dir))


def dense_state_year_grid(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    return panel.dense_state_year_grid(
        state_year_summary(spark, data_dir), read_states(spark, data_dir), years
    )


def state_year_pivot(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    return panel.state_year_pivot(panel_rows(spark, data_dir, years), years)


def panel_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_year_totals(panel_rows(spark, data_dir))


def panel_with_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_with_state_codes(panel_rows(spark, data_dir), read_states(spark, data_dir))


def victim_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.victim_share_by_state(
        incidents(spark, data_dir), read_victim_tables(spark, data_dir)
    )


def victim_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.victim_totals_by_year(
        incidents(spark, data_dir), read_victim_tables(spark, data_dir)
    )


def incidents_with_youth_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.incidents_with_youth_victims(
        incidents(spark, data_dir), read_victim_tables(spark, data_dir)
    )


def build_state_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the state lookup ids and store it as ``state_lookup``."""
    return catalog.replace_table(
        spark, dimensions.build_state_dimension(read_states(spark, data_dir)), "state_lookup"
    )


def state_casualty_rates(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    return rates.state_casualty_rates(incidents(spark, data_dir), read_population(spark, data_dir), years)


# --- data quality -----------------------------------------------------------


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_null_profile(read_incidents_raw(spark, data_dir))


def report_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.report_latency_profile(read_incidents_raw(spark, data_dir))


def late_reports(spark: SparkSession, data_dir: str, late_after_days: int = 30) -> DataFrame:
    return quality.late_reports(read_incidents_raw(spark, data_dir), late_after_days)


def invalid_count_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_count_reports(incidents(spark, data_dir))


def near_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.near_duplicate_reports(incidents(spark, data_dir))


def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeat_locations(incidents(spark, data_dir))


def orphan_victim_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_victim_records(
        tagged_victims(read_victim_tables(spark, data_dir)), read_incidents_raw(spark, data_dir)
    )


def repeated_victim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_victim_ids(tagged_victims(read_victim_tables(spark, data_dir)))


def city_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.city_name_matching(read_states(spark, data_dir), incidents(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.revision_history(read_incidents_raw(spark, data_dir))


def near_repeat_clustering(spark: SparkSession, data_dir: str, max_gap: int = 30) -> DataFrame:
    return repeats.near_repeat_clustering(read_incidents_raw(spark, data_dir), max_gap)


def changes_since_snapshot(spark: SparkSession, data_dir: str, day: dt.date = SNAPSHOT_DAY) -> DataFrame:
    return arrivals.changes_since(read_incidents_raw(spark, data_dir), day)


def reconcile_victim_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return victims.reconcile_victims(read_victim_tables(spark, data_dir), read_participants(spark, data_dir))


def derive_victim_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count child and teen victims from the participants and store them as four tables.

    The rows go to one table, ``derived_victims``, split by victim table and replaced in
    one step.  ``derived_children_killed`` and its three siblings read their part of it in
    the form of the received tables, so a stopped run never leaves old beside new ones.
    """
    counted = victims.derived_victims(read_participants(spark, data_dir))
    stored = catalog.replace_table(spark, counted, DERIVED_VICTIMS_TABLE, ["source"])
    for name, (_, _, count_column, _) in VICTIM_TABLES.items():
        catalog.create_or_replace_view(
            spark, f"derived_{name}", DERIVED_VICTIMS_TABLE,
            f"SELECT incident_id, n_victims AS {count_column} FROM {DERIVED_VICTIMS_TABLE} WHERE source = '{name}'",
        )
    return stored.drop("source")


def complete_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the incidents with gaps filled from other reports, people and cities; a rerun replaces them."""
    completed = completion.complete_incidents(
        read_incidents_raw(spark, data_dir), read_participants(spark, data_dir), read_states(spark, data_dir)
    )
    return catalog.replace_table(spark, completed, COMPLETED_TABLE)


def incident_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one nested record per incident, for a detail page or search index; a rerun replaces them."""
    records = dossiers.incident_dossiers(
        read_incidents_raw(spark, data_dir), read_participants(spark, data_dir), read_victim_tables(spark, data_dir)
    )
    return catalog.replace_table(spark, records, DOSSIER_TABLE)


def panel_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.panel_vintages(read_incidents_raw(spark, data_dir))


def city_outbreaks(spark: SparkSession, data_dir: str, max_days: int = 30) -> DataFrame:
    return outbreaks.city_outbreaks(read_incidents_raw(spark, data_dir), max_days)


# --- monthly series -----------------------------------------------------------


def anomalous_state_months(
    spark: SparkSession, data_dir: str, z_threshold: float = 3.0, min_count: int = 5
) -> DataFrame:
    return seasonal.anomalous_state_months(
        read_states(spark, data_dir), incidents(spark, data_dir), z_threshold, min_count
    )


def forecast_monthly_incidents(
    spark: SparkSession, data_dir: str, horizon: int = 6, history_months: int = 12
) -> DataFrame:
    return seasonal.forecast_monthly_incidents(
        read_states(spark, data_dir), incidents(spark, data_dir), horizon, history_months
    )


def nowcast_incidents(spark: SparkSession, data_dir: str, day: dt.date = SNAPSHOT_DAY) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return arrivals.nowcast_incidents(read_incidents_raw(spark, data_dir), day)


def seasonally_adjusted_incidents(
    spark: SparkSession, data_dir: str, first_year: int = min(DEFAULT_YEARS), last_year: int = max(DEFAULT_YEARS)
) -> DataFrame:
    return adjusted.seasonally_adjusted_incidents(
        incidents(spark, data_dir), read_states(spark, data_dir), first_year, last_year
    )


def seasonality_test(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    return seasonality.seasonality_test(incidents(spark, data_dir), years)


def fatality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident scored by a model trained on the others (see plans.classifier).

    Training and scoring both read the stored ``incidents`` table.
    """
    return classifier.fatality_classifier(dedup_incidents(spark, data_dir))


# --- estimates and samples ----------------------------------------------------


def approx_distinct_cities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_cities_by_state(read_incidents_raw(spark, data_dir))


def approx_distinct_incidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_incidents_by_year(read_incidents_raw(spark, data_dir))


def approx_casualty_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_casualty_quantiles_by_state(incidents(spark, data_dir))


def approx_top_cities(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    return approx.approx_top_cities(incidents(spark, data_dir), phi)


def stratified_sample_by_state(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    return approx.stratified_sample_by_state(incidents(spark, data_dir), fraction)


def incident_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.incident_link_groups(incidents(spark, data_dir))


# --- stored tables ------------------------------------------------------------


def load_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw reports; store valid rows by incident year, quarantine the rest."""
    return loading.load_reports(spark, read_incidents_raw(spark, data_dir))


def load_victim_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four victim tables as one tagged table; quarantine negatives."""
    return loading.load_victims(spark, read_victim_tables(spark, data_dir))


def upsert_latest_reports(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Merge the reports of ``data_dir`` into a current-incident table.

    Without a name, each folder of reports has a table of its own.
    """
    table = table or f"current_incidents_{source_tag(data_dir)}"
    return maintenance.merge_latest(spark, read_incidents_raw(spark, data_dir), table)


def zero_fill_year_by_year(
    spark: SparkSession,
    data_dir: str,
    years=DEFAULT_YEARS,
    table: str | None = None,
) -> DataFrame:
    """Store the summary, then append each listed year's zero rows in turn.

    A run that was stopped goes on after its last finished year.  Without a name,
    each folder of reports has a table of its own.
    """
    ensure_checkpoint_dir(spark)
    table = table or f"state_year_panel_by_year_{source_tag(data_dir)}"
    return maintenance.fill_years_one_by_one(
        spark,
        state_year_summary(spark, data_dir),
        read_states(spark, data_dir),
        table,
        years,
    )


# --- streams ------------------------------------------------------------------
# Settings are those of the functions in ``streaming.jobs``: pattern, files per batch, gap, years.


def stream_load_incident_reports(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return stream_jobs.stream_load_reports(spark, data_dir, **settings)


def stream_dedup_reports(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return stream_jobs.stream_dedup_reports(spark, data_dir, **settings)


def stream_daily_incident_counts(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return stream_jobs.stream_daily_incident_counts(spark, data_dir, **settings)


def stream_state_year_panel(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return stream_jobs.stream_state_year_panel(spark, data_dir, **settings)


def stream_upsert_latest_reports(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return stream_jobs.stream_upsert_latest_reports(spark, data_dir, **settings)


def stream_city_sessions(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return stream_jobs.stream_city_sessions(spark, data_dir, **settings)


def stream_rolling_30_day_counts(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return stream_jobs.stream_rolling_30_day_counts(spark, data_dir, **settings)


def stream_state_alerts(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return stream_jobs.stream_state_alerts(spark, data_dir, **settings)


# --- the whole exploration ------------------------------------------------------

EXPLORATION_STEPS = {
    "incident_listing": profile.incident_listing,
    "date_span": profile.date_span,
    "incidents_by_year": profile.incidents_by_year,
    "incidents_by_state": profile.incidents_by_state,
    "city_share_window": profile.city_share_window,
    "incidents_by_month": profile.incidents_by_month,
    "avg_casualties": profile.avg_casualties,
}

# Results of the exploration stored at the same time.
EXPLORATION_WRITERS = 4


def exploration_report(
    spark: SparkSession, data_dir: str, prefix: str = "exploration_", years=DEFAULT_YEARS
) -> DataFrame:
    """Run the whole exploration and store every result as a table.

    The cleaned incidents are stored once and every profile reads that stored
    table, so deduplication runs a single time and later steps start from a
    short lineage.  The results after it are independent of each other, so
    a few of them are written at once as concurrent Spark jobs that share the
    cluster.  Returns one row per stored result: its name, table and row
    count, in a fixed order.
    """
    raw = read_incidents_raw(spark, data_dir)
    states = read_states(spark, data_dir)
    victims = read_victim_tables(spark, data_dir)
    inc = catalog.replace_table(spark, _dedup(raw), prefix + INCIDENTS_TABLE)
    results = {name: step(inc) for name, step in EXPLORATION_STEPS.items()}
    results["state_counts"] = profile.state_counts(inc)
    results["states_without_incidents"] = dimensions.states_without_incidents(states, inc)
    results["missing_states_by_year"] = dimensions.missing_states_by_year(states, inc, years)
    summary = catalog.replace_table(
        spark, panel.state_year_summary(inc, victims), prefix + "state_year_summary"
    )
    results["state_year_panel"] = panel.with_zero_rows(summary, states, years)
    manifest = [
        (name, prefix + name, stored.count())
        for name, stored in ((INCIDENTS_TABLE, inc), ("state_year_summary", summary))
    ]

    def store(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        name, df = item
        stored = catalog.replace_table(spark, df, prefix + name)
        return name, prefix + name, stored.count()

    with ThreadPoolExecutor(max_workers=EXPLORATION_WRITERS) as pool:
        manifest.extend(pool.map(store, results.items()))
    catalog.create_or_replace_view(spark, prefix + PANEL_VIEW, prefix + "state_year_panel")
    return spark.createDataFrame(manifest, "analysis STRING, table_name STRING, n_rows BIGINT")
