"""Command-line interface to refresh, audit, monitor and incrementally update a lakehouse, or run a single job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import wardlake
from wardlake import (
    care,
    finance,
    identity,
    models,
    monitoring,
    plans,
    privacy,
    quality,
    streaming,
    upkeep,
)
from wardlake.finance.coverage import CoverageHistory
from wardlake.finance.ledger import RevenueMart
from wardlake.models.risk import AS_OF_SETTING
from wardlake.monitoring import dashboard, incidents, runs
from wardlake.plans.audit import Auditor
from wardlake.plans.branches import BranchTables
from wardlake.plans.refresh import refresh
from wardlake.plans.stage import LoadError, sample_log
from wardlake.privacy.erasure import erase_patients
from wardlake.quality.staleness import check_layers
from wardlake.schemas import (
    AUDIT_TABLE,
    BILLING_CHANGES,
    COVERAGE_CHANGES,
    LANDING_LINES,
)
from wardlake.scratch import PRODUCT_ROOT_SETTING
from wardlake.session import get_or_create_session, temporary_settings
from wardlake.sources.extract import open_extract
from wardlake.sources.landing import LandingFolder, restore_landing_from_extract
from wardlake.sources.tables import SESSION_CATALOG, Lakehouse, VerificationError
from wardlake.streaming import billing, layers, run_health
from wardlake.streaming.job import StreamJob, read_stream

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 40

JOB_PACKAGES = (
    care,
    finance,
    identity,
    models,
    monitoring,
    plans,
    privacy,
    quality,
    streaming,
)

# Audit log views available to the ``monitor`` command.
PANELS = {
    "kpis": dashboard.headline_figures,
    "flow": dashboard.flow,
    "datasets": dashboard.datasets,
    "layers": dashboard.records_by_layer,
    "quality": dashboard.dataset_quality,
    "breakdown": dashboard.quality_breakdown,
    "runs": runs.recent_runs,
    "trend": runs.quality_trend,
    "history": runs.numbered_history,
    "last-failure": runs.rows_of_run,
    "volumes": incidents.volume_anomalies,
    "incidents": incidents.failure_streaks,
    "errors": incidents.error_summary,
}

# Jobs available to the ``stream`` command, as (start function, streaming source tables, static silver tables).
STREAMS = {
    "bronze": (layers.ingest_lines, ["landing_lines"], []),
    "appointments": (layers.cleanse_appointments, ["appointments"], []),
    "revenue": (layers.maintain_revenue, ["billing"], []),
    "dashboard": (layers.maintain_dashboard, ["appointments"], ["doctors"]),
    "bill-state": (billing.track_bills, ["billing_changes"], []),
    "payments": (billing.total_payments, ["billing_changes"], []),
    "billing-delays": (billing.watch_billing_delays, ["appointments", "billing"], []),
    "run-health": (run_health.follow_audit, ["audit_log"], []),
}


def discover_extract_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public ``(spark, data_dir)`` functions in ``JOB_PACKAGES`` and ``upkeep``, keyed by name."""
    modules = [upkeep] + [
        importlib.import_module(module_info.name)
        for package in JOB_PACKAGES
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a table could not be loaded, found or verified, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    sample_log.setLevel(logging.INFO if options.show_samples else logging.WARNING)
    try:
        options.command(options)
    except (LoadError, LookupError, VerificationError) as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(options: argparse.Namespace) -> None:
    lake = _open_lakehouse(options)
    _show(
        refresh(lake, _get_landing_folder(lake, options)).drop(
            "run_id", "run_timestamp", "source_file", "layer_name"
        )
    )


def _audit(options: argparse.Namespace) -> None:
    lake = _open_lakehouse(options)
    _show(Auditor.of(lake, _get_landing_folder(lake, options)).record(lake.monitoring))


def _monitor(options: argparse.Namespace) -> None:
    lake = _open_lakehouse(options)
    if options.panel == "marts":
        _show(dashboard.count_mart_rows(lake.gold))
        return
    audit_log = lake.monitoring.read(AUDIT_TABLE)
    _show(
        PANELS[options.panel](
            runs.rows_of_run(audit_log, options.run_id) if options.run_id else audit_log
        )
    )


def _verify(options: argparse.Namespace) -> None:
    lake = _open_lakehouse(options)
    report = check_layers(lake.spark, lake.bronze, lake.silver, lake.gold)
    _show(report)
    if failed_tables := [
        f"{row.layer}.{row.table_name}"
        for row in report.collect()
        if row.state != "current"
    ]:
        raise VerificationError(f"not current: {', '.join(failed_tables)}")


def _erase(options: argparse.Namespace) -> None:
    lake = _open_lakehouse(options)
    _show(erase_patients(lake, lake.spark.read.parquet(options.patients)))


def _load_branches(options: argparse.Namespace) -> None:
    lake = _open_lakehouse(options)
    BranchTables(lake.spark, f"{lake.root}/branches").load(
        lake.spark.read.schema(LANDING_LINES).parquet(options.lines)
    )


def _merge_bills(options: argparse.Namespace) -> None:
    lake = _open_lakehouse(options)
    mart = RevenueMart.open(f"{lake.root}/merged", lake.silver.read("billing"))
    mart.refresh(lake.spark.read.schema(BILLING_CHANGES).parquet(options.changes))


def _merge_coverage(options: argparse.Namespace) -> None:
    lake = _open_lakehouse(options)
    history = CoverageHistory(lake.spark, f"{lake.root}/merged/coverage")
    history.merge(lake.spark.read.schema(COVERAGE_CHANGES).parquet(options.changes))


def _stream(options: argparse.Namespace) -> None:
    lake = _open_lakehouse(options)
    start_stream, streaming_tables, static_tables = STREAMS[options.name]
    job = StreamJob(lake.spark, f"{lake.root}/streams/{options.name}", options.interval)
    streams = [
        read_stream(lake.spark, f"{options.inbox}/{table}", table)
        for table in streaming_tables
    ]
    start_stream(job, *streams, *map(lake.silver.read, static_tables))
    job.wait()


def _run(options: argparse.Namespace) -> None:
    spark = get_or_create_session(options.master)
    overrides = {PRODUCT_ROOT_SETTING: options.keep, AS_OF_SETTING: options.as_of}
    with temporary_settings(
        spark, {name: value for name, value in overrides.items() if value}
    ):
        result = discover_extract_jobs()[options.job](spark, options.data)
        if options.output:
            result.write.parquet(options.output)
        else:
            _show(result)


def _jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(
        discover_extract_jobs().items(), key=lambda item: (item[1].__module__, item[0])
    ):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _open_lakehouse(options: argparse.Namespace) -> Lakehouse:
    return Lakehouse.at(
        get_or_create_session(options.master),
        options.root,
        options.prefix,
        options.catalog,
    )


def _get_landing_folder(
    lake: Lakehouse, options: argparse.Namespace
) -> LandingFolder | None:
    if options.archive:
        return restore_landing_from_extract(open_extract(lake.spark, options.archive))
    return (
        LandingFolder(lake.spark, options.landing, options.by_header)
        if options.landing
        else None
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlake", description=wardlake.__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--show-samples",
        action="store_true",
        help="log sample rows, which hold personal data",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, uses_lakehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        if uses_lakehouse:
            subparser.add_argument(
                "--root", required=True, help="the folder of the lakehouse"
            )
            subparser.add_argument(
                "--prefix", default="", help="put before the names of its databases"
            )
            subparser.add_argument(
                "--catalog",
                default=SESSION_CATALOG,
                help="the catalog that holds those databases",
            )
        return subparser

    for subparser in (
        add_command(
            "refresh",
            _refresh,
            "reload all layers and audit them; without a delivery, start from bronze",
        ),
        add_command("audit", _audit, "audit the layers as they are stored"),
    ):
        source_group = subparser.add_mutually_exclusive_group()
        source_group.add_argument("--landing", help="the folder of delivered CSV files")
        source_group.add_argument(
            "--archive", help="an extract whose landing_lines hold an earlier delivery"
        )
        subparser.add_argument(
            "--by-header",
            action="store_true",
            help="name columns by the header, not by position",
        )

    monitor_parser = add_command("monitor", _monitor, "show one monitoring panel")
    monitor_parser.add_argument("panel", choices=[*PANELS, "marts"])
    monitor_parser.add_argument(
        "--run-id", help="look only at this run of the audit log"
    )

    add_command(
        "verify", _verify, "check silver and gold row by row against the layer before"
    )

    erase_parser = add_command(
        "erase",
        _erase,
        "erase patients with their visits, treatments and bills from all three layers",
    )
    erase_parser.add_argument(
        "--patients",
        required=True,
        help="a Parquet file or folder with the column patient_id",
    )

    branches_parser = add_command(
        "load-branches",
        _load_branches,
        "append the branches' files to the tables under ROOT/branches",
    )
    branches_parser.add_argument(
        "--lines",
        required=True,
        help="a Parquet file or folder with the lines of whole files",
    )

    bills_parser = add_command(
        "merge-bills",
        _merge_bills,
        "apply billing changes to the bills and revenue under ROOT/merged",
    )
    coverage_parser = add_command(
        "merge-coverage",
        _merge_coverage,
        "fit coverage changes into the history under ROOT/merged",
    )
    for subparser in (bills_parser, coverage_parser):
        subparser.add_argument(
            "--changes",
            required=True,
            help="a Parquet file or folder with one batch of the feed",
        )

    stream_parser = add_command(
        "stream",
        _stream,
        "keep a table under ROOT/streams current from arriving Parquet files",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="the folder with one subfolder of arriving files for each table",
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running at this pace, such as '1 minute'; by default, only catch up",
    )

    run_parser = add_command(
        "run", _run, "run one job and show or store its result", uses_lakehouse=False
    )
    run_parser.add_argument(
        "job",
        choices=sorted(discover_extract_jobs()),
        metavar="job",
        help="a name listed by the jobs command",
    )
    run_parser.add_argument(
        "--data",
        required=True,
        help="a lakehouse's folder, or one with a <table>.parquet for each table",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet; by default, it is shown",
    )
    run_parser.add_argument(
        "--keep",
        help="a lasting folder for the tables, exports and models that the job makes or reuses",
    )
    run_parser.add_argument(
        "--as-of",
        help="the first day, as yyyy-mm-dd, on which an appointment counts as upcoming",
    )

    add_command(
        "jobs", _jobs, "list the jobs that the run command knows", uses_lakehouse=False
    )
    return parser
