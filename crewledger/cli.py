"""Load, build, check and report on workforce data.

The exit status is 0 on success, 1 if the data failed a check, and 2 if the job could not run.
"""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.catalog import all_queries
from crewledger.features import parity
from crewledger.features.declaration import FEATURE_MART
from crewledger.features.drift import feature_drift
from crewledger.features.queries import attrition_features, feature_backfill
from crewledger.features.snapshots import resolve_snapshot_date
from crewledger.features.store import FeatureStore
from crewledger.ingest.export import export_tables
from crewledger.ingest.inferred import describe_columns, infer_tables, load_inferred
from crewledger.ingest.lines import DamagedDeliveryError
from crewledger.ingest.loads import load_all_or_nothing, load_delivery, load_export
from crewledger.modeling.backtest import backtest
from crewledger.modeling.exit_risk import ExitRiskModel, write_predictions
from crewledger.modeling.outlook import audit_fairness
from crewledger.modeling.queries import attrition_forecast
from crewledger.operators.frames import union_all
from crewledger.operators.tags import MUTABILITY_TAGS
from crewledger.plans.build import FrameCache, Warehouse
from crewledger.plans.dictionary import build_data_dictionary
from crewledger.plans.gates import FAILED_RULES_REPORT, broken_rules, gated_build
from crewledger.plans.live import rebuild_core_table, replace_raw_table
from crewledger.plans.namespaces import register
from crewledger.plans.rebuild import SOURCE_TESTS_REPORT, rebuild_from_delivery
from crewledger.plans.refresh import refresh
from crewledger.plans.relations import RELATIONS, BuildSettings
from crewledger.plans.screening import SCREENED, screened_build
from crewledger.quality.validation import summarize_check_families, validate
from crewledger.schemas import RAW_SCHEMAS
from crewledger.session import start_session
from crewledger.sources.delivery import Delivery, read_delivery
from crewledger.sources.files import join_path
from crewledger.sources.folder import DataFolder
from crewledger.sources.table import MissingTableError, Table
from crewledger.streaming import jobs
from crewledger.streaming.feeds import read_csv_feed, read_feed
from crewledger.streaming.sinks import UpsertJob
from crewledger.warehouse.dimensions import CALENDAR_END, CALENDAR_START
from crewledger.warehouse.history import as_extract, merge_extracts

log = logging.getLogger(__name__)

OK, CHECK_FAILED, COULD_NOT_RUN = 0, 1, 2
MAX_DISPLAY_ROWS = 200

# Each Parquet-fed streaming job, with the input table whose rows it expects.
STREAMING_JOBS = {
    "monthly-flows": (jobs.MonthlyFlows, "workforce_events"),
    "quarterly-enps": (jobs.QuarterlyEnps, "survey_responses"),
    "survey-signals": (jobs.SurveySignals, "survey_responses"),
    "current-pay": (jobs.CurrentPay, "compensation"),
    "employee-history": (jobs.EmployeeHistory, "roster_extracts"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("crewledger").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        return args.command(spark or start_session(), args) or OK
    except DamagedDeliveryError as refusal:
        log.error("%s; pass --accept-damaged to load it all the same", refusal)
        return CHECK_FAILED
    except (MissingTableError, ValueError) as refusal:
        log.error("%s", refusal, exc_info=args.verbose)
    except Exception:
        log.exception("the job broke down")
    return COULD_NOT_RUN


def _load(spark: SparkSession, args: Namespace) -> int:
    """Load a folder of CSV files into the raw tables."""
    if args.mode == "quarantine":
        loaded = load_delivery(spark, args.delivery, args.target, args.accept_damaged)
        _show_report(loaded.counts)
        bad_lines = union_all(
            table.quarantine.read() for table in loaded.tables.values()
        )
        return _show_report(
            bad_lines.groupBy("table_name", "reason", "column_name").count()
        )
    lines = read_delivery(spark, args.delivery)
    if args.mode == "inferred":
        return _show_report(describe_columns(load_inferred(lines, args.target)))
    return _show_report(load_all_or_nothing(lines, args.target), fails_if="NOT loaded")


def _export(spark: SparkSession, args: Namespace) -> int:
    """Export the raw tables as CSV and verify the files."""
    return _show_report(
        export_tables(DataFolder(spark, args.data), args.target), "differing_rows > 0"
    )


def _import(spark: SparkSession, args: Namespace) -> int:
    """Load the raw tables from an export."""
    return _show_report(
        load_export(spark, args.export, args.target), fails_if="NOT loaded"
    )


def _validate(spark: SparkSession, args: Namespace) -> int:
    """Decide whether a data set is fit to load."""
    if args.csv:
        checks = validate(infer_tables(read_delivery(spark, args.data)))
    else:
        checks = validate(DataFolder(spark, args.data).raw_tables_as_stored())
    _show_report(checks)
    return _show_report(summarize_check_families(checks), fails_if="NOT passed")


def _build(spark: SparkSession, args: Namespace) -> int:
    """Publish the warehouse from raw tables."""
    warehouse = Warehouse(spark, args.target, args.prefix)
    first_day, last_day = args.calendar
    day = resolve_snapshot_date(args.snapshot_date)
    settings = BuildSettings(
        args.data, day, calendar_start=first_day, calendar_end=last_day
    )
    if not (args.gated or args.screened):
        warehouse.build(settings, args.only)
        return _show_report(warehouse.inventory(args.only or RELATIONS))
    outcome = (screened_build if args.screened else gated_build)(
        warehouse, settings, args.only
    )
    _show_report(outcome.summary())
    return _show_report(warehouse.report(FAILED_RULES_REPORT).read(), fails_if="true")


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Bring a published warehouse up to date, and count what changed in each relation."""
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    day = resolve_snapshot_date(args.snapshot_date)
    run_time = datetime.fromisoformat(args.run_time)
    return _show_report(refresh(warehouse, BuildSettings(args.data, day, run_time)))


def _replace(spark: SparkSession, args: Namespace) -> None:
    """Replace one raw table by --rows, or rebuild one core table; the marts show it at once."""
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    if args.rows:
        replace_raw_table(
            warehouse, args.table, _read_table_or_parquet(spark, args.rows)
        )
    else:
        rebuild_core_table(warehouse, args.table)


def _catalog(spark: SparkSession, args: Namespace) -> None:
    """Register a published warehouse as <layer>.<name>, and describe all its columns."""
    _write_or_show(
        build_data_dictionary(Warehouse(spark, args.warehouse, args.prefix)),
        args.output,
    )


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a warehouse, data folder or table no longer uses, for retention."""
    places = [
        args.folder,
        *(join_path(args.folder, name) for name in ("raw", SCREENED)),
    ]
    tables = [
        args.folder,
        *(join_path(place, name) for place in places for name in RAW_SCHEMAS),
    ]
    unused = [
        folder for table in tables for folder in Table(spark, table).unused_folders()
    ]
    for folder in unused + Warehouse(spark, args.folder).unused_folders():
        print(folder)


def _test(spark: SparkSession, args: Namespace) -> int:
    """Run the declared tests on everything that a warehouse has published."""
    warehouse = Warehouse(spark, args.warehouse)
    published = warehouse.published()
    failures = broken_rules(FrameCache(warehouse), published)
    print(
        *failures,
        f"{len(failures)} rules broken in {len(published)} relations",
        sep="\n",
    )
    return CHECK_FAILED if failures else OK


def _rebuild(spark: SparkSession, args: Namespace) -> int:
    """Load a delivery, test it and publish the warehouse; goes on where a stopped run ended."""
    day = resolve_snapshot_date(args.snapshot_date)
    delivery = Delivery.in_folder(spark, args.delivery)
    warehouse = rebuild_from_delivery(
        delivery, args.target, day, args.accept_damaged, args.prefix
    )
    _show_report(warehouse.report(SOURCE_TESTS_REPORT).read().filter("NOT passed"))
    return _show_report(warehouse.inventory())


def _history(spark: SparkSession, args: Namespace) -> None:
    """Merge a roster, as seen at one run time, into the employee history."""
    extract = as_extract(
        _read_table_or_parquet(spark, args.roster),
        datetime.fromisoformat(args.run_time),
    )
    merge_extracts(Table(spark, args.history), extract)


def _features(spark: SparkSession, args: Namespace) -> None:
    """Publish the feature mart for one snapshot date."""
    attrition_features(spark, args.data, args.target, args.snapshot_date)


def _backfill(spark: SparkSession, args: Namespace) -> int:
    """Complete a feature store for a list of snapshot dates."""
    stored = feature_backfill(spark, args.data, args.store, args.dates, args.rebuild)
    return _show_report(
        stored.groupBy("snapshot_date").count().orderBy("snapshot_date")
    )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Read one date of a feature store, choosing columns by their tags."""
    rows = FeatureStore(spark, args.store).extract(
        date.fromisoformat(args.date), args.tags
    )
    _write_or_show(rows, args.output)


def _parity(spark: SparkSession, args: Namespace) -> int:
    """Compare two feature marts; each is a warehouse, a published table or Parquet."""
    a = _read_mart(spark, args.mart_a)
    b = _read_mart(spark, args.mart_b)
    comparison = parity.compare_marts(a, b)
    _show_report(comparison)
    return _show_report(parity.summarize_parity(comparison), fails_if="mismatched > 0")


def _train(spark: SparkSession, args: Namespace) -> int:
    """Train the exit risk model on one date of a feature store."""
    features = FeatureStore(spark, args.store).read([date.fromisoformat(args.date)])
    return _show_report(
        ExitRiskModel.train(features).save(Table(spark, args.model)).read()
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score one date of a feature store with a saved model."""
    day = date.fromisoformat(args.date)
    model = ExitRiskModel.load(Table(spark, args.model))
    scored = model.score(FeatureStore(spark, args.store).read([day]))
    write_predictions(Table(spark, args.predictions), scored, day)


def _backtest(spark: SparkSession, args: Namespace) -> int:
    """Train and test exit models through time on a feature store, and store their predictions."""
    store = FeatureStore(spark, args.store)
    predictions = Table(spark, args.predictions)
    return _show_report(
        backtest(store, args.dates, predictions).orderBy("test_date", "feature_set")
    )


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast resignations with the model in <target>/model, storing <target>/predictions."""
    day = date.fromisoformat(args.date)
    _write_or_show(attrition_forecast(spark, args.data, args.target, day), args.output)


def _audit(spark: SparkSession, args: Namespace) -> int:
    """Audit one date's stored predictions for disparate impact."""
    predictions = Table(spark, args.predictions).read([args.date])
    return _show_report(audit_fairness(predictions), fails_if="verdict = 'FAIL'")


def _drift(spark: SparkSession, args: Namespace) -> int:
    """Compare every date of a feature store with the one that a model was trained on."""
    store = FeatureStore(spark, args.store)
    baseline = date.fromisoformat(args.date)
    drifted = feature_drift(
        store.read([baseline, *store.dates()]), baseline, store.dates()
    )
    return _show_report(drifted, fails_if="verdict = 'FAIL'")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the files that land in a folder."""
    if args.job == "file-ingest":
        job = jobs.FileIngest(spark, args.target, args.accept_damaged)
        feed = read_csv_feed(spark, args.feed)
    else:
        kind, table = STREAMING_JOBS[args.job]
        feed = read_feed(spark, args.feed, table)
        if not issubclass(kind, jobs.DepartmentTotals):
            job = kind(spark, args.target)
        elif args.roster:
            job = kind(spark, args.target, _read_table_or_parquet(spark, args.roster))
        else:
            raise ValueError(f"{args.job} needs --roster")
    job.start(feed, args.every).awaitTermination()
    if args.compact and isinstance(job, UpsertJob):
        job.compact()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on a warehouse, as <layer>.<name>, or a store, as features.attrition_snapshots."""
    store = FeatureStore(spark, args.folder)
    warehouse = Warehouse(spark, args.folder, args.prefix)
    if store.table.exists():
        store.register()
    elif warehouse.published():
        register(warehouse)
    _write_or_show(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args.output)


def _read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def _read_mart(spark: SparkSession, path: str) -> DataFrame:
    warehouse = Warehouse(spark, path)
    return (
        warehouse[FEATURE_MART]
        if warehouse.is_published(FEATURE_MART)
        else _read_table_or_parquet(spark, path)
    )


def _show_report(report: DataFrame, fails_if: str = "false") -> int:
    report.show(MAX_DISPLAY_ROWS, truncate=False)
    return OK if report.filter(fails_if).isEmpty() else CHECK_FAILED


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show_report(rows)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="crewledger", description=__doc__)
    parser.add_argument("-v", "--verbose", action="store_true", help="log progress")
    parser.add_argument(
        "--prefix", default="", help="of a warehouse's namespaces, such as dev_"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *positional: str) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        arguments = commands.add_parser(name, help=purpose, description=purpose)
        arguments.set_defaults(command=command)
        for argument in positional:
            arguments.add_argument(argument)
        return arguments

    load = add(_load, "delivery", "target")
    load.add_argument(
        "--mode", choices=("strict", "quarantine", "inferred"), default="strict"
    )
    add(_export, "data", "target")
    add(_import, "export", "target")
    add(_validate, "data").add_argument(
        "--csv", action="store_true", help="data is a delivery"
    )

    build = add(_build, "data", "target")
    checks = build.add_mutually_exclusive_group()
    checks.add_argument(
        "--gated", action="store_true", help="let failed tests block dependants"
    )
    checks.add_argument(
        "--screened", action="store_true", help="quarantine bad rows first"
    )
    build.add_argument("--only", nargs="+", choices=RELATIONS, metavar="RELATION")
    build.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=(CALENDAR_START, CALENDAR_END),
        metavar=("FIRST_DAY", "LAST_DAY"),
    )
    rebuild = add(_rebuild, "delivery", "target")
    refreshing = add(_refresh, "data", "warehouse", "run_time")
    for dated in (build, rebuild, refreshing, add(_features, "data", "target")):
        dated.add_argument(
            "--snapshot-date", help="of the features; default: twelve months ago"
        )
    add(_replace, "warehouse", "table").add_argument(
        "--rows", help="Parquet or a loaded table"
    )
    add(_test, "warehouse")
    add(_superseded, "folder")
    add(_history, "roster", "run_time", "history")

    backfill = add(_backfill, "data", "store")
    backfill.add_argument("dates", nargs="+", type=date.fromisoformat)
    backfill.add_argument(
        "--rebuild", action="store_true", help="also replace stored dates"
    )
    extract = add(_extract, "store", "date")
    extract.add_argument(
        "--tags", nargs="+", choices=MUTABILITY_TAGS, default=MUTABILITY_TAGS
    )
    add(_parity, "mart_a", "mart_b")
    add(_train, "store", "date", "model")
    add(_score, "store", "date", "model", "predictions")
    add(_backtest, "store", "predictions").add_argument(
        "dates", nargs="+", type=date.fromisoformat
    )
    forecast = add(_forecast, "data", "date", "target")
    add(_audit, "predictions", "date")
    add(_drift, "store", "date")

    stream = add(_stream)
    stream.add_argument("job", choices=[*STREAMING_JOBS, "file-ingest"])
    stream.add_argument("feed")
    stream.add_argument("target")
    stream.add_argument(
        "--roster", help="the employees, for the jobs that group by department"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--compact", action="store_true", help="at the end, keep only current rows"
    )
    for lenient in (load, rebuild, stream):
        lenient.add_argument(
            "--accept-damaged",
            action="store_true",
            help="despite wrong headers or absent tables",
        )

    query, known = add(_query), all_queries()
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(f"{name}\n    {known[name].__doc__}" for name in known)
    query.add_argument("name", choices=known, metavar="name", help="one of those below")
    query.add_argument("data")
    catalog = add(_catalog, "warehouse")
    sql = add(_sql, "folder", "statement")
    for with_rows in (extract, forecast, query, catalog, sql):
        with_rows.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    return parser
