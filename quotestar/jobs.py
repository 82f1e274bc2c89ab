"""Runnable jobs: each takes a session and the folder holding the tables.

A table folder holds `quote_stage.parquet`, `quote_archives.parquet` and
`load_runs.parquet`. Every job reads what it needs from there, builds one
lazy plan and returns it; jobs that write (loads, rebuilds, streams) write
under the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.operators.graph import component_labels, component_sizes
from quotestar.operators.keys import assign_ids, next_key_after
from quotestar.operators.relational import insert_if_absent
from quotestar.operators.sketches import approx_distinct_per_group, approx_quantiles, heavy_hitters
from quotestar.operators.streaks import longest_runs
from quotestar.plans import analytics, archive_reports, audits, deliveries, history, loads, quality, rebuild, star
from quotestar.plans.warehouse import Warehouse, published_reports
from quotestar.schemas import STAGE_COLUMNS
from quotestar.session import new_work_dir
from quotestar.sinks.warehouse import StagingTable, StarCatalog
from quotestar.sources import archives as zips
from quotestar.sources import fixed_width, manifest
from quotestar.sources.tables import read_archives, read_runs, read_stage, table_path
from quotestar.streaming import ingest

QUARANTINE_COLUMNS = "source_path string, line_no bigint, reason string, line string"


def _fact(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    stage = read_stage(spark, root)
    return star.fact_rows(stage, extra), stage


# --- the star --------------------------------------------------------------


def dim_market_type(spark: SparkSession, root: str) -> DataFrame:
    """Market types present in staging, with their fixed label."""
    return star.dim_market_type(read_stage(spark, root))


def dim_bdi(spark: SparkSession, root: str) -> DataFrame:
    """Bulletin codes present in staging, with their fixed label."""
    return star.dim_bdi(read_stage(spark, root))


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    """One company name per ticker, from its earliest loaded row."""
    return star.dim_company(read_stage(spark, root))


def dim_security(spark: SparkSession, root: str) -> DataFrame:
    """One distribution number and ISIN per share class, from its earliest row."""
    return star.dim_security(read_stage(spark, root))


def fact_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The quote fact over the staging table."""
    return star.fact_quotes(read_stage(spark, root))


def primary_key_violations(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """NULL or repeated primary keys the star tables would receive."""
    stage = read_stage(spark, root)
    calendar = star.dim_calendar(spark, star.CALENDAR_START, as_of or dt.date.today())
    return audits.primary_key_violations(stage, calendar)


def foreign_key_violations(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Staging rows kept out of the fact, one row per failing key."""
    return audits.foreign_key_violations(read_stage(spark, root), star.CALENDAR_START, as_of or dt.date.today())


# --- the warehouse reports -------------------------------------------------


def top_volume_ticker_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The ticker(s) with the largest traded volume each year, with company name."""
    fact, stage = _fact(spark, root)
    return analytics.top_volume_ticker_per_year(fact, star.dim_company(stage))


def top_companies_by_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Five companies with the most fact rows over their five busiest years."""
    fact, stage = _fact(spark, root)
    return analytics.top_companies_by_sessions(fact, star.dim_company(stage))


def quotes_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per company name, largest first."""
    fact, stage = _fact(spark, root)
    return analytics.quotes_per_company(fact, star.dim_company(stage))


def highest_price_class(spark: SparkSession, root: str) -> DataFrame:
    """The share class with the highest daily high."""
    fact, _ = _fact(spark, root)
    return analytics.highest_price_class(fact)


def busiest_days(spark: SparkSession, root: str) -> DataFrame:
    """The ten trade dates with the most fact rows."""
    fact, _ = _fact(spark, root)
    return analytics.busiest_days(fact)


def volume_by_ticker_year(spark: SparkSession, root: str) -> DataFrame:
    """Traded volume per ticker and year."""
    fact, _ = _fact(spark, root)
    return analytics.volume_by_ticker_year(fact)


def busiest_years_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Each company's five years with the most fact rows."""
    fact, stage = _fact(spark, root)
    return analytics.busiest_years_per_company(fact, star.dim_company(stage))


def max_price_per_class(spark: SparkSession, root: str) -> DataFrame:
    """The highest daily high of each share class."""
    fact, _ = _fact(spark, root)
    return analytics.max_price_per_class(fact)


def rows_per_trade_date(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows on every trade date."""
    fact, _ = _fact(spark, root)
    return analytics.rows_per_trade_date(fact)


def company_volume_rank_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year the ten companies with the most volume, ties sharing ranks."""
    fact, stage = _fact(spark, root)
    return analytics.company_volume_rank_per_year(fact, star.dim_company(stage))


def volume_by_market_type_year(spark: SparkSession, root: str) -> DataFrame:
    """Volume and rows per year and market type, labelled."""
    fact, _ = _fact(spark, root)
    return analytics.volume_by_market_type_year(fact)


def rows_by_bdi_category(spark: SparkSession, root: str) -> DataFrame:
    """Rows, trades and volume per bulletin category, labelled."""
    fact, _ = _fact(spark, root)
    return analytics.rows_by_bdi_category(fact)


def quarterly_volume_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Volume per company and calendar quarter through the calendar dimension."""
    fact, stage = _fact(spark, root)
    return analytics.quarterly_volume_by_company(fact, star.dim_company(stage), star.calendar_through_data(stage))


def top_tickers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The three tickers with the most volume in each month."""
    fact, _ = _fact(spark, root)
    return analytics.top_tickers_per_month(fact)


def monthly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Monthly open, high, low, close and volume per ticker."""
    fact, _ = _fact(spark, root)
    return analytics.monthly_ohlc(fact)


def daily_close_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each ticker's close."""
    fact, _ = _fact(spark, root)
    return analytics.daily_close_change(fact)


def yearly_vwap_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average price per ticker and year."""
    fact, _ = _fact(spark, root, extra=("quantidade_papeis_negociados",))
    return analytics.yearly_vwap_by_ticker(fact)


def volume_rollup_year_market(spark: SparkSession, root: str) -> DataFrame:
    """Volume by year and market type with subtotals and a grand total."""
    fact, _ = _fact(spark, root)
    return analytics.volume_rollup_year_market(fact)


def year_over_year_company_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each company's yearly volume beside the previous year's."""
    fact, stage = _fact(spark, root)
    return analytics.year_over_year_company_volume(fact, star.dim_company(stage))


def company_market_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each company's share of the year's volume."""
    fact, stage = _fact(spark, root)
    return analytics.company_market_share_by_year(fact, star.dim_company(stage))


def average_daily_volume_by_ticker_year(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, total volume and mean volume per session, per ticker and year."""
    fact, _ = _fact(spark, root)
    return analytics.average_daily_volume_by_ticker_year(fact)


def rolling_volatility_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Spread of each ticker's latest 21 daily returns, on each session."""
    fact, _ = _fact(spark, root)
    return analytics.rolling_volatility_by_ticker(fact)


def liquidity_weighted_index(spark: SparkSession, root: str) -> DataFrame:
    """A market index weighted by the volume that each ticker traded in the month before."""
    fact, _ = _fact(spark, root)
    return analytics.liquidity_weighted_index(fact)


def historized_star(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the ticker dimension with its versions, and the fact with the version of each row; return the dimension."""
    work = target or new_work_dir(spark, "historized_star")
    fact, _ = _fact(spark, root, history.STATE)
    days = history.ticker_days(fact)
    days.write.mode("errorifexists").parquet(f"{work}/ticker_days")
    days = spark.read.schema(days.schema).parquet(f"{work}/ticker_days")
    versions = history.historized_tickers(days)
    versions.write.mode("errorifexists").parquet(f"{work}/dim_ticker_versions")
    history.historized_fact(star.fact_rows(read_stage(spark, root)), days).write.mode("errorifexists").parquet(f"{work}/fato_pregao")
    return spark.read.schema(versions.schema).parquet(f"{work}/dim_ticker_versions")


def daily_market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Advancing, declining and unchanged tickers per trade date."""
    fact, _ = _fact(spark, root)
    return analytics.daily_market_breadth(fact)


# --- staging quality -------------------------------------------------------


def stage_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Records staged more than once."""
    return quality.stage_duplicate_records(read_stage(spark, root))


def company_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name each ticker carried, with first and last date."""
    return quality.company_name_history(read_stage(spark, root))


def share_class_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Share classes whose rows disagree on distribution number or ISIN."""
    return quality.share_class_conflicts(read_stage(spark, root))


def unlabeled_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes in staging without a label."""
    return quality.unlabeled_codes(read_stage(spark, root))


def missing_trade_days(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays of the staged span without quotes."""
    return quality.missing_trade_days(read_stage(spark, root))


def price_sanity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose prices contradict each other."""
    return quality.price_sanity_violations(read_stage(spark, root))


def late_loaded_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Trade dates staged after rows of later dates."""
    return quality.late_loaded_sessions(read_stage(spark, root))


def ticker_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last session and activity per ticker."""
    return quality.ticker_activity_span(read_stage(spark, root))


def null_field_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per staging column."""
    return quality.null_field_report(read_stage(spark, root))


def deduplicate_stage(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace staging by one row per distinct record, the earliest loaded.

    The kept rows become a new staging table (a fresh folder, partitioned by
    trade year); the input table is left as it is.
    """
    staging = StagingTable(spark, target or new_work_dir(spark, "deduplicate_stage"))
    kept = quality.deduplicate_stage(read_stage(spark, root))
    unsourced = kept.select("*", F.lit(None).cast("string").alias("source_path"), F.lit(None).cast("long").alias("line_no"))
    staging.append(unsourced, ["deduplicated"], replace=True)
    return staging.rows()


# --- sketches, graphs, runs ------------------------------------------------


def approx_distinct_tickers_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tickers per year (within 1% typical, exact when small)."""
    stage = read_stage(spark, root).where(F.col("data_pregao").isNotNull())
    dated = stage.select(F.year("data_pregao").cast("int").alias("year"), "cod_negociacao")
    est = approx_distinct_per_group(dated, "year", "cod_negociacao")
    return est.select("year", F.col("n").alias("tickers"))


def approx_heavy_hitter_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers holding at least one percent of all staging rows."""
    hitters = heavy_hitters(read_stage(spark, root), "cod_negociacao", 0.01)
    return hitters.select("cod_negociacao", F.col("rows").alias("quote_rows"))


def approx_price_quantiles_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Median and 99th percentile of the average price per share class."""
    q = approx_quantiles(read_stage(spark, root), "especificacao_papel", "preco_medio", (0.5, 0.99))
    return q.select("especificacao_papel", "rows", F.col("q0").alias("p50"), F.col("q1").alias("p99"))


def security_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Tickers grouped into securities through shared ISIN codes."""
    stage = read_stage(spark, root)
    tickers = stage.where(F.col("cod_negociacao").isNotNull()).select("cod_negociacao").distinct()
    edges = (
        stage.where(F.col("cod_negociacao").isNotNull() & F.col("cod_isin").isNotNull())
        .select("cod_negociacao", "cod_isin")
        .distinct()
    )
    edges = edges.checkpoint()  # each round reads them, and the sizes too
    labels = component_labels(tickers, edges, "cod_negociacao", "cod_isin")
    sized = component_sizes(labels, edges, "cod_negociacao", "cod_isin")
    return sized.select(
        "cod_negociacao",
        F.col("label").alias("group_id"),
        F.col("rights").alias("isins"),
        F.col("lefts").alias("tickers"),
    )


def longest_trading_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's longest run of consecutive sessions with a quote."""
    return longest_runs(read_stage(spark, root), "cod_negociacao", "data_pregao")


# --- landed archives and the run log ---------------------------------------


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every numbered line of every readable landed archive."""
    return zips.read_zip_lines(read_archives(spark, root))


def archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines without the first and last line of each member."""
    return zips.drop_header_and_trailer(archive_lines(spark, root))


def parse_fixed_width(spark: SparkSession, root: str) -> DataFrame:
    """Record lines cut into their 26 fields as trimmed text."""
    return fixed_width.parse_fixed_width(archive_records(spark, root))


def parse_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Valid record lines as typed staging rows."""
    return fixed_width.parse_quotes(archive_records(spark, root))


def _parsed_copy(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The valid record lines, written once for a job that reads them several times."""
    rows, path = parse_quotes(spark, root), new_work_dir(spark, job)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def quarantine_bad_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Record lines that cannot be staged, with the first reason, written to a quarantine table."""
    out = target or new_work_dir(spark, "quarantine_bad_records")
    fixed_width.quarantine_bad_records(archive_records(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.schema(QUARANTINE_COLUMNS).parquet(out)


def archive_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed archive: readable, member present, counts and trailer check."""
    return archive_reports.archive_audit(zips.read_archives(read_archives(spark, root)))


def repeated_archive_landings(spark: SparkSession, root: str) -> DataFrame:
    """Archives landed more than once in a segment, and whether copies match."""
    return archive_reports.repeated_archive_landings(read_archives(spark, root))


def assign_stage_ids(spark: SparkSession, root: str) -> DataFrame:
    """Parsed archive rows with ids continuing the staging key sequence."""
    start = next_key_after(read_stage(spark, root))
    return assign_ids(_parsed_copy(spark, root, "assign_stage_ids"), ["source_path", "line_no"], start)


def daily_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The archive each scheduled daily run must fetch."""
    return manifest.daily_manifest(read_runs(spark, root))


def missing_archives(spark: SparkSession, root: str, first_year: int = 2018, last_year: int = 2023) -> DataFrame:
    """Expected yearly and daily archives that never landed."""
    expected = manifest.expected_archives(spark, read_runs(spark, root), first_year, last_year)
    return manifest.missing_archives(expected, read_archives(spark, root))


def run_log_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days of the daily schedule without a successful run."""
    return archive_reports.run_log_gaps(read_runs(spark, root))


def incremental_company_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The ticker dimension upserted with newly parsed archive rows, in the order in which they would be numbered."""
    existing, incoming = star.dim_company(read_stage(spark, root)), parse_quotes(spark, root)
    return insert_if_absent(existing, incoming, "cod_negociacao", ["nome_empresa"], F.struct("source_path", "line_no"))


def incremental_security_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The share-class dimension upserted with newly parsed archive rows, in the order in which they would be numbered."""
    existing, incoming = star.dim_security(read_stage(spark, root)), parse_quotes(spark, root)
    attributes = ["num_distribuicao_papel", "cod_isin"]
    return insert_if_absent(existing, incoming, "especificacao_papel", attributes, F.struct("source_path", "line_no"))


def restate_sessions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """A staging table in which every session comes from its newest delivery."""
    archives = read_archives(spark, root)
    found = loads.parse_archives(archives)
    staging = StagingTable(spark, target or new_work_dir(spark, "restate_sessions"))
    keyed = assign_ids(deliveries.restated_rows(found.rows, archives), ["data_pregao", "source_path", "line_no"])
    staging.append(keyed, ["restated"], found.rejected, found.status, replace=True)
    return staging.appended_with_source().select("source_path", "line_no", *STAGE_COLUMNS)


def session_delivery_differences(spark: SparkSession, root: str) -> DataFrame:
    """How many records each older delivery of a session lacks or has beyond the newest."""
    rows = _parsed_copy(spark, root, "session_delivery_differences")
    return deliveries.delivery_differences(rows, read_archives(spark, root))


# --- loads and the star rebuild ------------------------------------------------


def _latest_run_date(spark: SparkSession, root: str) -> dt.date:
    """The most recent daily run date in the run log (one scalar)."""
    return manifest.run_dates(read_runs(spark, root)).agg(F.max("run_date")).collect()[0][0]


def backfill_yearly_archives(
    spark: SparkSession, root: str, first_year: int = 2018, last_year: int = 2023, target: str | None = None
) -> DataFrame:
    """Reset a staging table and load every landed yearly archive of the range."""
    staging = StagingTable(spark, target or new_work_dir(spark, "backfill_yearly_archives"))
    report = loads.backfill(spark, read_archives(spark, root), staging, first_year, last_year)
    return report.appended


def resume_interrupted_backfill(
    spark: SparkSession, root: str, target: str, first_year: int = 2018, last_year: int = 2023
) -> DataFrame:
    """Carry on a yearly backfill in `target`: keep committed archives, load the rest."""
    staging = StagingTable(spark, target)
    report = loads.backfill(spark, read_archives(spark, root), staging, first_year, last_year, resume=True)
    return report.appended


def daily_quote_load(spark: SparkSession, root: str, run_date: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Append the previous weekday's archive for one run date (default: the latest run)."""
    run_date = run_date or _latest_run_date(spark, root)
    staging = StagingTable(spark, target or new_work_dir(spark, "daily_quote_load"), base=table_path(root, "quote_stage"))
    report = loads.daily_loads(spark, read_archives(spark, root), loads.single_run(spark, run_date), staging)
    return report.appended


def catch_up_daily_loads(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replay every scheduled daily run in order, appending each landed session once."""
    staging = StagingTable(spark, target or new_work_dir(spark, "catch_up_daily_loads"), base=table_path(root, "quote_stage"))
    runs = manifest.run_dates(read_runs(spark, root))
    report = loads.daily_loads(spark, read_archives(spark, root), runs, staging)
    return report.appended


def rebuild_star_schema(spark: SparkSession, root: str, as_of: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Rebuild, audit and publish the star from the whole staging table."""
    catalog = StarCatalog(spark, target or new_work_dir(spark, "rebuild_star_schema"))
    return rebuild.rebuild_star(spark, read_stage(spark, root), catalog, as_of or dt.date.today())


def nightly_refresh(spark: SparkSession, root: str, run_date: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Load the run date's archive into staging, then rebuild and publish the star."""
    run_date = run_date or _latest_run_date(spark, root)
    work = target or new_work_dir(spark, "nightly_refresh")
    staging = StagingTable(spark, f"{work}/stage", base=table_path(root, "quote_stage"))
    loads.daily_loads(spark, read_archives(spark, root), loads.single_run(spark, run_date), staging)
    catalog = StarCatalog(spark, f"{work}/star")
    return rebuild.rebuild_star(spark, staging.rows(), catalog, run_date)


# --- the standing warehouse -----------------------------------------------


def _landed_for_setup(spark: SparkSession, root: str) -> DataFrame:
    return read_archives(spark, root, "setup_archives")


def warehouse_setup_and_nights(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    run_date: dt.date | None = None,
    first_year: int = 2018,
    last_year: int = 2023,
) -> DataFrame:
    """Set up the warehouse in `target` if it is new, and run every night that it lacks, or only `run_date`.

    Returns one row per night that the warehouse has had.
    """
    store = Warehouse(spark, target or new_work_dir(spark, "warehouse"))
    archives = _landed_for_setup(spark, root)
    store.set_up(archives, first_year, last_year)
    landed = archives.where(F.col("path").contains("/run_date=")).select("run_date").distinct()
    store.run_nights(archives, [run_date] if run_date else [r.run_date for r in landed.collect()])
    return store.nights().drop("star_commit")


def _warehouse(spark: SparkSession, root: str, target: str | None) -> Warehouse:
    """The warehouse in `target`; without one, a new warehouse that is set up and brought up to date first."""
    if target is None:
        target = new_work_dir(spark, "warehouse")
        warehouse_setup_and_nights(spark, root, target)
    return Warehouse(spark, target)


def published_star_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The five headline reports from the star that the warehouse in `target` last published.

    Without a `target`, a warehouse is set up and brought up to date first.
    """
    return published_reports(_warehouse(spark, root, target).star)


def published_report_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """What changed in the five headline reports from one published star to the next."""
    return _warehouse(spark, root, target).report_changes()


def release_blocked_star(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Set aside the staging rows that fail the audits and publish the star again; how many rows each table had and has."""
    store = _warehouse(spark, root, target)

    def sizes() -> dict[str, int]:
        star_rows = {name: table.rows for name, table in store.star.current().items()}
        return {"stage": store.staging.appended().count(), "quarantine": store.staging.set_aside().count()} | star_rows

    before, last_night = sizes(), store.nights().agg(F.max("run_date")).first()[0]
    store.set_failing_rows_aside(last_night)
    rows = [(name, before.get(name, 0), now) for name, now in sizes().items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def staged_row_lineage(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The night, archive and line behind every staging row of a warehouse.

    Without a `target`, a staging table is filled for the purpose, all nights at
    once: that gives the same rows and keys as one night after the other.
    """
    store = Warehouse(spark, target or new_work_dir(spark, "staged_row_lineage"))
    if target is None:
        archives = _landed_for_setup(spark, root)
        store.set_up(archives, 2018, 2023)
        nights = archives.where(F.col("path").contains("/run_date=")).select("run_date").distinct()
        loads.daily_loads(spark, archives, nights, store.staging)
    return store.lineage()


# --- streaming ----------------------------------------------------------------


def _stream_into(spark: SparkSession, root: str, job: str, totals=None, prepare=lambda rows: rows) -> tuple[StagingTable, DataFrame | None]:
    """Ingest all landed archives; with `totals`, also keep that running total."""
    work = new_work_dir(spark, job)
    staging = StagingTable(spark, f"{work}/stage", base=table_path(root, "quote_stage"))
    table = totals and totals(spark, f"{work}/totals")
    body = ingest.ArchiveIngest(staging, [(table, prepare)] if table else [])
    ingest.run_ingest(ingest.archive_stream(spark, table_path(root, "quote_archives")), body, f"{work}/_checkpoint")
    return staging, table and table.current()


def stream_landed_archives(spark: SparkSession, root: str) -> DataFrame:
    """Ingest landed archives as a stream; each segment's session is appended once."""
    return _stream_into(spark, root, "stream_landed_archives")[0].appended()


def stream_rows_per_trade_date(spark: SparkSession, root: str) -> DataFrame:
    """Running count of streamed quote rows per trade date."""
    _, totals = _stream_into(spark, root, "stream_rows_per_trade_date", ingest.rows_per_trade_date_totals)
    if totals is None:
        return spark.createDataFrame([], "data_pregao date, quote_rows bigint")
    return totals.select("data_pregao", "quote_rows")


def stream_volume_by_ticker_year(spark: SparkSession, root: str) -> DataFrame:
    """Running traded volume per ticker and year from streamed archives."""
    kind = ingest.volume_by_ticker_year_totals
    _, totals = _stream_into(spark, root, "stream_volume_by_ticker_year", kind, ingest.ticker_year_rows)
    if totals is None:
        return spark.createDataFrame([], "cod_negociacao string, year int, total_volume decimal(38,0), quote_rows bigint")
    return totals.select("cod_negociacao", "year", "total_volume", "quote_rows")


def unusual_volume_alerts(spark: SparkSession, root: str, sessions: int = 20, factor: int = 10) -> DataFrame:
    """Streamed sessions on which a ticker traded far more than it usually does.

    Alerts follow from all sessions staged so far, so one that lands late corrects
    those of later dates, and a restart changes nothing.
    """
    staging, _ = _stream_into(spark, root, "unusual_volume_alerts")
    return analytics.unusual_volumes(staging.appended(), sessions, factor)


def late_archive_alerts(spark: SparkSession, root: str, max_delay_days: int = 3) -> DataFrame:
    """Daily archives landing more than max_delay_days after their session, as a stream."""
    work = new_work_dir(spark, "late_archive_alerts")
    source = ingest.archive_stream(spark, table_path(root, "quote_archives"))
    ingest.run_late_alerts(source, f"{work}/alerts", f"{work}/_checkpoint", max_delay_days)
    alerts = "source_path string, session_date date, landed_at timestamp, delay_days int"
    return spark.read.schema(alerts).parquet(f"{work}/alerts")
