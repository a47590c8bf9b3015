"""End-to-end jobs that read an inbox of exports and a folder of registry documents."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kioskledger.functions.dates import month_of
from kioskledger.jobs.books import add_statements, has_ledger, initialize_ledger
from kioskledger.jobs.concurrency import run_concurrently
from kioskledger.jobs.findings import (
    export_findings,
    findings,
    settlement_findings,
    store_warnings,
)
from kioskledger.jobs.gate import find_input_issues, enforce_quality_gate
from kioskledger.jobs.ingest import IngestResult, count_exports
from kioskledger.jobs.loaded_files import IncrementalLoadPlan
from kioskledger.jobs.upkeep import sync_inbox_to_draft
from kioskledger.operators.ledger import wide_ledger
from kioskledger.operators.registry import get_latest_records
from kioskledger.operators.report import render_html_rows, render_html_statements
from kioskledger.sinks.pages import PdfRenderer, write_html_pages, write_pdf_pages
from kioskledger.sources.inbox import read_inbox, read_registry_folder
from kioskledger.sources.registry_documents import (
    parse_documents,
    extract_registry_records,
    skipped_documents,
)
from kioskledger.sources.tables import build_holiday_table, build_rate_table
from kioskledger.sources.workbooks import SheetReader, convert_workbooks
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import Draft, Snapshot, publishing
from kioskledger.terms import STANDING_TERMS, Contract, Terms


@dataclass(frozen=True)
class Options:
    """Pricing, parsing and rendering options for the end-to-end jobs.

    Attributes:
        terms: The contract's scalar parameters.
        rates: Rate card that overrides the default rates.
        holidays: Public holidays that override the default calendar.
        read_sheet: Reader for exports that are binary workbooks rather than CSV.
        typeset: Renderer that adds a PDF version of each report page.
        lenient: Also accept sheets with alternative headers or timestamp formats.
        strict: Run the quality gate first, and publish nothing if it finds a fatal issue.
    """

    terms: Terms = STANDING_TERMS
    rates: DataFrame | None = None
    holidays: DataFrame | None = None
    read_sheet: SheetReader | None = None
    typeset: PdfRenderer | None = None
    lenient: bool = False
    strict: bool = False


def run_report(
    spark: SparkSession,
    inbox: str,
    registry: str,
    output: str,
    options: Options = Options(),
) -> Snapshot:
    """Publish the ``wide_ledger`` and its right-to-left ``report``, overwriting existing output."""

    def publish(txn: Draft, counts: DataFrame, contract: Contract) -> None:
        wide_df = wide_ledger(counts, contract).withColumn("month", month_of("day"))
        html_rows = render_html_rows(txn.replace("wide_ledger", wide_df, "month"))
        write_html_pages(html_rows, txn.new_folder("report"))
        if options.typeset:
            write_pdf_pages(
                render_html_statements(html_rows),
                txn.new_folder("report_pdf"),
                options.typeset,
            )

    with publishing(spark, output, afresh=True) as txn:
        _settle(txn, inbox, registry, options, publish)
    return txn


def run_statements(
    spark: SparkSession,
    inbox: str,
    registry: str,
    output: str,
    options: Options = Options(),
) -> Snapshot:
    """Publish ``ledger``, ``summary`` and ``statements``, overwriting existing output.

    The fleet total and its month are logged and saved in the notes as ``fleet_total``.
    """

    def publish(txn: Draft, counts: DataFrame, contract: Contract) -> None:
        txn.notes["lenient"] = options.lenient
        initialize_ledger(txn, counts, contract, with_statements=True)

    with publishing(spark, output, afresh=True) as txn:
        _settle(txn, inbox, registry, options, publish)
    return txn


def keep_statements(
    spark: SparkSession,
    inbox: str,
    registry: str,
    output: str,
    options: Options = Options(),
) -> Snapshot:
    """Incrementally sync a published settlement with its inbox and registry, and list ``changes``.

    The result matches :func:`run_statements`, plus any print log the ledger was initialized from.
    Only new, overwritten and deleted exports and edited sites are processed, and only the
    affected statements are regenerated.
    """
    if not has_ledger(Snapshot(spark, output)):
        return run_statements(spark, inbox, registry, output, options)

    with publishing(spark, output) as txn:
        files, contract = run_concurrently(
            spark,
            lambda: _load_exports(spark, inbox, options),
            lambda: _contract(txn, registry, options),
        )
        ingest_result = sync_inbox_to_draft(
            txn, files, contract, options.lenient, _registry_findings(txn)
        )
        _validate_if_strict(txn, ingest_result, contract, options)
        add_statements(txn)
    return txn


def _load_exports(spark: SparkSession, inbox: str, options: Options) -> DataFrame:
    files = read_inbox(spark, inbox)
    return convert_workbooks(files, options.read_sheet) if options.read_sheet else files


def _contract(txn: Draft, registry: str, options: Options) -> Contract:
    """Build a contract from a registry folder or file, storing its sites and skipped documents."""
    spark = txn.spark
    parsed = materialize(parse_documents(read_registry_folder(spark, registry)))
    sites, _ = run_concurrently(
        spark,
        lambda: txn.replace(
            "registry", get_latest_records(extract_registry_records(parsed))
        ),
        lambda: txn.replace("skipped_documents", skipped_documents(parsed)),
    )
    return Contract(
        registry=sites,
        rates=build_rate_table(spark) if options.rates is None else options.rates,
        holidays=(
            build_holiday_table(spark) if options.holidays is None else options.holidays
        ),
        terms=options.terms,
    )


def _registry_findings(txn: Draft) -> DataFrame:
    return findings(
        txn.read("skipped_documents"), "skipped_document", "path", "version_id"
    )


def _validate_if_strict(
    txn: Draft, ingest_result: IngestResult, contract: Contract, options: Options
) -> None:
    if options.strict:
        enforce_quality_gate(
            find_input_issues(ingest_result, txn.read("skipped_documents"), contract),
            txn.root,
        )


def _settle(
    txn: Draft,
    inbox: str,
    registry: str,
    options: Options,
    publish: Callable[[Draft, DataFrame, Contract], None],
) -> None:
    """Read the inbox and registry, and pass the print counts and contract to ``publish``.

    Also stores the registry used, the file load metadata, quarantined records and warnings.
    """
    spark = txn.spark

    def ingest_exports() -> tuple[IncrementalLoadPlan, IngestResult]:
        load_plan = IncrementalLoadPlan(
            txn, _load_exports(spark, inbox, options), options.lenient
        )
        return load_plan, count_exports(load_plan.files, options.terms, options.lenient)

    (load_plan, ingest_result), contract = run_concurrently(
        spark, ingest_exports, lambda: _contract(txn, registry, options)
    )
    _validate_if_strict(txn, ingest_result, contract, options)
    counts, rejects, outcomes = ingest_result

    def write_warnings() -> None:
        warning_dfs = export_findings(outcomes), settlement_findings(counts, contract)
        store_warnings(txn, _registry_findings(txn), *warning_dfs)

    run_concurrently(
        spark,
        lambda: publish(txn, counts, contract),
        lambda: txn.replace("quarantine", rejects),
        lambda: load_plan.record(outcomes),
        write_warnings,
    )
