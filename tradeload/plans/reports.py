"""Named read-only reports over a folder of landed and stored tables.

Each function takes a session and the folder holding the tables
(``export_lines``, ``import_lines``, ``landed_files``, ``publisher_pages``,
``load_markers``, ``stored_exports``, ``stored_imports``) and returns a lazy
DataFrame.  Nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeload.config import configure
from tradeload.functions.codes import numeric_code
from tradeload.operators import dimensions as dims
from tradeload.operators import (
    complexity,
    estimates,
    growth,
    landings,
    models,
    quality,
    reconcile,
    repairs,
    revisions,
    segments,
    stamps,
    trade,
)
from tradeload.operators.facts import current_facts
from tradeload.schema import CODE_COLUMNS, EXPORT, FILE_PREFIX, IMPORT
from tradeload.sources import tables


def _lines(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return tables.fact_lines(spark, base, EXPORT), tables.fact_lines(spark, base, IMPORT)


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return current_facts(*_lines(spark, base))


def _landed(spark: SparkSession, base: str) -> DataFrame:
    return tables.landed_files(spark, base)


def _stored(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return tables.stored_facts(spark, base, EXPORT), tables.stored_facts(spark, base, IMPORT)


# Stamps and markers


def extract_update_stamps(spark: SparkSession, base: str) -> DataFrame:
    """The publisher's update stamp of every fetched page, in the stored form (null when absent)."""
    configure(spark)
    return stamps.extract_update_stamps(tables.publisher_pages(spark, base))


def first_marker(spark: SparkSession, base: str) -> DataFrame:
    """The stored stamp the daily check compares against: the marker first by load time as text."""
    configure(spark)
    return stamps.first_marker(tables.load_markers(spark, base))


def stamp_changed(spark: SparkSession, base: str) -> DataFrame:
    """Per fetched page, whether its stamp would count as a change against the stored marker."""
    configure(spark)
    return stamps.stamp_changed(tables.publisher_pages(spark, base), tables.load_markers(spark, base))


def stamp_change_history(spark: SparkSession, base: str) -> DataFrame:
    """The publisher's update history as runs of an unchanged stamp over valid fetches."""
    configure(spark)
    return stamps.stamp_change_history(tables.publisher_pages(spark, base))


def refresh_decisions_over_history(spark: SparkSession, base: str) -> DataFrame:
    """Replay of the daily check: each day's latest valid stamp against the previous one."""
    configure(spark)
    return stamps.refresh_decisions_over_history(tables.publisher_pages(spark, base), tables.load_markers(spark, base))


def stamp_first_seen_by_url(spark: SparkSession, base: str) -> DataFrame:
    """When each address first and last showed each stamp, to see how far mirrors lag."""
    configure(spark)
    return stamps.stamp_first_seen_by_url(tables.publisher_pages(spark, base))


# Reconciliation and checks


def dry_run_refresh_plan(spark: SparkSession, base: str, closed_years=(2022,), open_years=(2023,),
                         force: bool = False) -> DataFrame:
    """Which years of both flows a refresh would reload, and whether their files load.

    Source counts read only ``src_file`` (a pruned, filtered scan); the load
    check reads every field once for the conformance rules.
    """
    ex, im = _lines(spark, base)
    loadable = quality.validate_fact_files(_landed(spark, base), ex, im).select("file_name", "loadable")
    years = list(closed_years) + list(open_years)
    parts = []
    for flow, lines in ((EXPORT, ex), (IMPORT, im)):
        stored = reconcile.stored_counts(tables.stored_facts(spark, base, flow), years)
        plan = reconcile.plan_refresh(
            spark, reconcile.source_counts(lines, flow, years), stored, closed_years, open_years, force
        )
        name = F.concat(F.lit(FILE_PREFIX[flow] + "_"), F.col("co_ano").cast("string"), F.lit(".csv"))
        parts.append(plan.select(F.lit(flow).alias("movimentacao"), "*", name.alias("file_name")))
    plan = parts[0].unionByName(parts[1])
    return plan.join(loadable, "file_name", "left").select(
        "movimentacao", "co_ano", "source_rows", "stored_rows", "reload",
        F.coalesce("loadable", F.lit(False)).alias("loadable"),
    )


def fact_file_revision_diff(spark: SparkSession, base: str) -> DataFrame:
    """Which months of each yearly file changed since its previous landing, to choose the months to merge."""
    earlier = tables.read_table(spark, base, "earlier_lines")
    return revisions.fact_file_revision_diff(*_lines(spark, base), earlier)


def monthly_trade_vintages(spark: SparkSession, base: str) -> DataFrame:
    """Each month's trade as it was known after every landing of any file."""
    ex, im = _lines(spark, base)
    earlier = tables.read_table(spark, base, "earlier_lines")
    return landings.monthly_trade_vintages(landings.landed_facts({EXPORT: ex, IMPORT: im}, earlier, _landed(spark, base)))


def reconcile_counts_all_years(spark: SparkSession, base: str) -> DataFrame:
    """Source and stored row counts for every year either side knows, per flow."""
    ex, im = _lines(spark, base)
    return reconcile.reconcile_counts_all_years(ex, im, *_stored(spark, base))


def source_vs_stored_diff(spark: SparkSession, base: str) -> DataFrame:
    """Value rows whose copies differ between the landed files and the stored tables."""
    return reconcile.source_vs_stored_diff(_facts(spark, base), *_stored(spark, base))


def revised_years(spark: SparkSession, base: str) -> DataFrame:
    """Years whose content changed at the publisher although the row count stayed the same."""
    return reconcile.revised_years(spark, _facts(spark, base), *_stored(spark, base))


def refresh_impact_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows and value a reload of 2022 and 2023 would add and remove, per flow and year."""
    return reconcile.refresh_impact_summary(spark, _facts(spark, base), *_stored(spark, base))


def validate_fact_files(spark: SparkSession, base: str) -> DataFrame:
    """Header, line count and refused lines of every landed yearly file; which may load."""
    ex, im = _lines(spark, base)
    return quality.validate_fact_files(_landed(spark, base), ex, im)


def quarantine_fact_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line a typed load must refuse, with the first failing column."""
    return quality.quarantine_fact_lines(*_lines(spark, base))


def duplicate_fact_lines(spark: SparkSession, base: str) -> DataFrame:
    """Groups of lines repeated within a file, which the loader keeps as separate facts."""
    return quality.duplicate_fact_lines(*_lines(spark, base))


def profile_fact_columns(spark: SparkSession, base: str) -> DataFrame:
    """Nulls, distinct values, lengths and non-numeric values per file and raw column."""
    return quality.profile_fact_columns(*_lines(spark, base))


def late_lines_report(spark: SparkSession, base: str) -> DataFrame:
    """Per file and month, lines that arrive after lines of a later month."""
    return quality.late_lines_report(*_lines(spark, base))


def hot_partner_skew_report(spark: SparkSession, base: str) -> DataFrame:
    """Share of each file held by its largest partner and product, to size skewed keys."""
    return quality.hot_partner_skew_report(*_lines(spark, base))


def lookup_parse_report(spark: SparkSession, base: str) -> DataFrame:
    """Records, missing and extra columns, null and repeated keys of each landed lookup."""
    configure(spark)
    return quality.lookup_parse_report(_landed(spark, base))


def orphan_codes_report(spark: SparkSession, base: str) -> DataFrame:
    """Fact codes missing from their lookup, with the lines and value they carry."""
    return quality.orphan_codes_report(_facts(spark, base), _landed(spark, base))


def repair_orphan_codes(spark: SparkSession, base: str) -> DataFrame:
    """The code that was probably meant by each fact code its lookup doesn't know."""
    ex, im = _lines(spark, base)
    codes = [F.col(c) for c in CODE_COLUMNS]
    return repairs.repair_orphan_codes(ex.select(*codes).union(im.select(*codes)), _landed(spark, base))


def lookup_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether joining facts to each many-to-one lookup keeps every line exactly once."""
    return quality.lookup_key_check(_facts(spark, base), _landed(spark, base))


def warehouse_year_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, months covered and value totals the warehouse holds per flow and year."""
    ex, im = _stored(spark, base)
    configure(spark)
    cols = ["movimentacao", "co_ano", "co_mes", "vl_fob", "kg_liquido"]
    return trade.warehouse_year_summary(ex.select(*cols).unionByName(im.select(*cols)))


# Fact views


def conformed_trade_facts(spark: SparkSession, base: str) -> DataFrame:
    """Typed, flow-tagged lines of the current files of both flows, with line identity."""
    return _facts(spark, base)


def legacy_numeric_codes(spark: SparkSession, base: str) -> DataFrame:
    """Fact codes in the legacy loader's form (digit-only codes without leading zeros)."""
    ex, im = _lines(spark, base)
    codes = [c for c in CODE_COLUMNS if c != "sg_uf_ncm"]
    cols = ["src_file", "line_no", *[numeric_code(F.col(c)).alias(c) for c in codes]]
    return ex.select(*cols).unionByName(im.select(*cols))


def product_dimension(spark: SparkSession, base: str) -> DataFrame:
    """One row per product code with unit, heading, chapter and industry names."""
    configure(spark)
    return dims.product_dimension(_landed(spark, base))


def country_dimension(spark: SparkSession, base: str) -> DataFrame:
    """One row per country with its name and its blocs."""
    configure(spark)
    return dims.country_dimension(_landed(spark, base))


# Trade analytics


def _names(spark: SparkSession, base: str, table: str, key: str, *names: str, key_alias: str | None = None) -> DataFrame:
    return dims.lookup_names(_landed(spark, base), table, key, *names, key_alias=key_alias)


def unit_value_by_product(spark: SparkSession, base: str) -> DataFrame:
    """FOB value per net kilogram per product, flow and year."""
    return trade.unit_value_by_product(_facts(spark, base))


def import_cif_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Import cost with freight and insurance per partner and month."""
    return trade.import_cif_by_country(_facts(spark, base))


def freight_share_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Freight as a share of import value per transport mode and year."""
    return trade.freight_share_by_mode(_facts(spark, base), _names(spark, base, "via", "co_via", "no_via"))


def ytd_growth_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date growth per partner: open year against the same months of the closed year."""
    return trade.ytd_growth_by_country(_facts(spark, base))


def trade_growth_decomposition(spark: SparkSession, base: str) -> DataFrame:
    """Growth of trade with each partner by cause: new and dropped products, volume and price."""
    return growth.trade_growth_decomposition(_facts(spark, base))


def cumulative_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly value and its running year-to-date total per flow and year."""
    return trade.cumulative_by_month(_facts(spark, base))


def monthly_partner_rank(spark: SparkSession, base: str) -> DataFrame:
    """Dense rank of partners by value within each flow and month."""
    return trade.monthly_partner_rank(_facts(spark, base))


def market_share_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Each partner's share of a product's value per flow and year."""
    return trade.market_share_by_product(_facts(spark, base))


def product_concentration_hhi(spark: SparkSession, base: str) -> DataFrame:
    """Herfindahl-Hirschman concentration of each partner's trade across products."""
    return trade.product_concentration_hhi(_facts(spark, base))


def trade_cube_country_chapter(spark: SparkSession, base: str) -> DataFrame:
    """Export lines and value by country and chapter with subtotals, per year."""
    return trade.trade_cube_country_chapter(_facts(spark, base))


def pivot_months_by_flow(spark: SparkSession, base: str) -> DataFrame:
    """Twelve monthly value columns and the total per partner, flow and year."""
    return trade.pivot_months_by_flow(_facts(spark, base))


def trade_balance_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Export and import value and their difference per year and month."""
    return trade.trade_balance_by_month(_facts(spark, base))


def trade_balance_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Yearly balance with each partner, with the partner's name."""
    return trade.trade_balance_by_country(_facts(spark, base), _names(spark, base, "pais", "co_pais", "no_pais"))


def top_partner_countries(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest partners by value per flow and year."""
    return trade.top_partner_countries(_facts(spark, base), _names(spark, base, "pais", "co_pais", "no_pais"))


def top_products_by_country(spark: SparkSession, base: str) -> DataFrame:
    """The five largest products of every partner per flow and year."""
    return trade.top_products_by_country(_facts(spark, base), _names(spark, base, "ncm", "co_ncm", "no_ncm_por"))


def exports_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Exports per state of origin and year, with each state's share of the year."""
    uf = _names(spark, base, "uf", "sg_uf", "no_uf", key_alias="sg_uf_ncm")
    return trade.exports_by_state(_facts(spark, base), uf)


def exports_by_chapter(spark: SparkSession, base: str) -> DataFrame:
    """Lines, weight and value per product chapter, flow and year."""
    return trade.exports_by_chapter(_facts(spark, base), _names(spark, base, "ncm_sh", "co_sh2", "no_sh2_por"))


def trade_by_bloc(spark: SparkSession, base: str) -> DataFrame:
    """Value per economic bloc; a country in several blocs counts in each."""
    return trade.trade_by_bloc(_facts(spark, base), dims.bloc_links(_landed(spark, base)))


def exports_by_state_and_bloc(spark: SparkSession, base: str) -> DataFrame:
    """Export value from each state to each bloc per year."""
    landed = _landed(spark, base)
    uf = dims.lookup_names(landed, "uf", "sg_uf", "no_uf", key_alias="sg_uf_ncm")
    return trade.exports_by_state_and_bloc(_facts(spark, base), dims.bloc_links(landed), uf)


def trade_by_isic_section(spark: SparkSession, base: str) -> DataFrame:
    """Value per industry section through each product's industry class."""
    landed = _landed(spark, base)
    classes = dims.lookup_names(landed, "ncm", "co_ncm", "co_isic_classe")
    sections = dims.lookup_names(landed, "ncm_isic", "co_isic_classe", "co_isic_secao")
    product_section = (
        classes.join(sections, "co_isic_classe", "left").select("co_ncm", "co_isic_secao")
    )
    section_names = dims.lookup_names(landed, "ncm_isic", "co_isic_secao", "no_isic_secao")
    return trade.trade_by_isic_section(_facts(spark, base), product_section, section_names)


def trade_by_transport_mode(spark: SparkSession, base: str) -> DataFrame:
    """Lines, weight and value per transport mode, flow and year."""
    return trade.trade_by_transport_mode(_facts(spark, base), _names(spark, base, "via", "co_via", "no_via"))


def top_customs_offices(spark: SparkSession, base: str) -> DataFrame:
    """The twenty customs offices handling the most value per flow and year."""
    return trade.top_customs_offices(_facts(spark, base), _names(spark, base, "urf", "co_urf", "no_urf"))


def import_origin_state_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Import value and CIF from each partner into each destination state per year."""
    return trade.import_origin_state_matrix(_facts(spark, base))


def state_product_diversity(spark: SparkSession, base: str) -> DataFrame:
    """Distinct products and partners each state trades, per flow and year."""
    return trade.state_product_diversity(_facts(spark, base))


def seasonality_by_chapter(spark: SparkSession, base: str) -> DataFrame:
    """Each month's share of a chapter's closed-year value, per flow."""
    return trade.seasonality_by_chapter(_facts(spark, base))


def new_markets(spark: SparkSession, base: str) -> DataFrame:
    """Partner-product pairs traded in the open year but not in the closed year."""
    return trade.new_markets(_facts(spark, base))


def lost_markets(spark: SparkSession, base: str) -> DataFrame:
    """Partner-product pairs traded in the closed year but not so far in the open year."""
    return trade.lost_markets(_facts(spark, base))


def top_growing_products(spark: SparkSession, base: str) -> DataFrame:
    """The twenty products whose year-to-date value grew most, per flow."""
    return trade.top_growing_products(_facts(spark, base), _names(spark, base, "ncm", "co_ncm", "no_ncm_por"))


def intra_industry_trade_index(spark: SparkSession, base: str) -> DataFrame:
    """Grubel-Lloyd overlap of exports and imports per partner and heading."""
    return trade.intra_industry_trade_index(_facts(spark, base))


def unit_value_index_by_chapter(spark: SparkSession, base: str) -> DataFrame:
    """Open-year unit values weighted by closed-year quantities, per chapter."""
    return trade.unit_value_index_by_chapter(_facts(spark, base))


# Estimates and samples


def unit_value_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose value per kilogram is more than ten MADs from their product's median."""
    return estimates.unit_value_outliers(_facts(spark, base))


def approx_unit_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """10th, 50th and 90th percentile of value per kilogram per chapter and flow."""
    return estimates.approx_unit_value_quantiles(_facts(spark, base))


def approx_distinct_products_per_country(spark: SparkSession, base: str) -> DataFrame:
    """Distinct products traded with each partner per flow and year."""
    return estimates.approx_distinct_products_per_country(_facts(spark, base))


def approx_heavy_partner_products(spark: SparkSession, base: str) -> DataFrame:
    """Partner-product pairs holding at least 0.1% of their flow's lines."""
    return estimates.heavy_partner_products(_facts(spark, base))


def stratified_line_sample(spark: SparkSession, base: str) -> DataFrame:
    """A 1% random sample of lines per file and month, for manual review."""
    ex, im = _lines(spark, base)
    cols = ["src_file", "line_no", "co_mes"]
    return estimates.stratified_line_sample(ex.select(*cols).unionByName(im.select(*cols)))


# Specialisation and complexity


def revealed_comparative_advantage(spark: SparkSession, base: str) -> DataFrame:
    """Balassa index of each state in each heading from the closed year's exports."""
    return complexity.revealed_comparative_advantage(_facts(spark, base))


def state_complexity_index(spark: SparkSession, base: str) -> DataFrame:
    """Economic complexity of each state from its export specialisation."""
    return complexity.state_complexity_index(spark, _facts(spark, base))


def product_complexity_index(spark: SparkSession, base: str) -> DataFrame:
    """Complexity of each heading from the states that export it with advantage."""
    return complexity.product_complexity_index(spark, _facts(spark, base))


def export_opportunities(spark: SparkSession, base: str) -> DataFrame:
    """Headings each state could export next, by their closeness to what it exports with advantage."""
    return complexity.export_opportunities(spark, _facts(spark, base))


def product_proximity(spark: SparkSession, base: str) -> DataFrame:
    """How often states with an advantage in one heading also have it in another."""
    return complexity.product_proximity(_facts(spark, base))


# Models


def weight_value_regression(spark: SparkSession, base: str) -> DataFrame:
    """Log-linear model of net weight from value per flow and chapter."""
    return models.weight_value_regression(_facts(spark, base))


def impute_missing_weights(spark: SparkSession, base: str) -> DataFrame:
    """Net weights for lines without one, from the weight-value model of their chapter."""
    facts = _facts(spark, base)
    return models.impute_missing_weights(facts, models.weight_value_regression(facts))


def _history(spark: SparkSession, base: str, before_year: int) -> DataFrame:
    ex, im = _stored(spark, base)
    cols = ["movimentacao", "co_ano", "co_mes", "co_ncm", "co_pais", "co_via", "co_urf", "qt_estat", "kg_liquido", "vl_fob"]
    return ex.select(*cols).unionByName(im.select(*cols)).where(F.col("co_ano") < before_year)


def unit_value_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores for the current files' lines, trained on stored years before them."""
    return models.unit_value_anomaly_scores(_facts(spark, base), _history(spark, base, 2022))


def partner_cluster_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Six segments of partner countries by what they trade, with each segment's size and main chapter."""
    return segments.partner_cluster_profiles(_facts(spark, base))


def partner_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Segments of partners with similar chapter mixes, per flow."""
    return models.partner_clusters(_facts(spark, base))


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The forecast replayed on the closed year with the open year's published months, against actuals."""
    ex, _ = _stored(spark, base)
    return models.forecast_backtest(_facts(spark, base), ex)


def forecast_monthly_exports(spark: SparkSession, base: str) -> DataFrame:
    """Export value per chapter for the open year's months not yet published."""
    ex, _ = _stored(spark, base)
    return models.forecast_monthly_exports(_facts(spark, base), ex)
