"""Settle kiosk commissions from the command line."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from kioskledger.analysis.reloads import already_loaded
from kioskledger.jobs import (
    from_files,
    ingest,
    models,
    month_close,
    payments,
    reconcile,
    recovery,
    registry,
    upkeep,
)
from kioskledger.jobs.books import has_ledger, read_last_adjustments
from kioskledger.jobs.recorded_contract import load_saved_contract
from kioskledger.jobs.settlement import publish_ledger
from kioskledger.jobs.withdrawals import trace_exports
from kioskledger.plans.catalog import QUERIES
from kioskledger.schemas import TABLE_SCHEMAS
from kioskledger.session import build_session
from kioskledger.sinks.pages import typeset_pdf
from kioskledger.sources.inbox import (
    WatchedInbox,
    read_inbox,
    read_registry_folder,
    stream_inbox,
)
from kioskledger.sources.tables import Tables
from kioskledger.sources.workbooks import convert_workbooks, read_first_sheet
from kioskledger.storage.store import INDEX, Snapshot, publishing
from kioskledger.streaming import activity, intake, resettle, settlement
from kioskledger.terms import STANDING_TERMS, Contract, Terms


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


_OPTIONS = {
    "tables": {
        "--tables": dict(required=True, help="folder of the NAME.parquet tables")
    },
    "inbox": {
        "--inbox": dict(required=True, help="folder of *.xls exports"),
        "--workbooks": dict(action="store_true", help="also read binary Excel exports"),
        "--lenient": dict(
            action="store_true", help="also read other headers and time formats"
        ),
    },
    "registry": {
        "--registry": dict(required=True, help="a JSON registry, or a folder of them")
    },
    "strict": {
        "--strict": dict(action="store_true", help="publish nothing from damaged input")
    },
    "prices": {
        "--tables": dict(
            help="folder of rate_card and public_holidays, if not standing"
        )
    },
    "contract": {
        "--tables": dict(
            help="folder of the contract's tables, if not the recorded one"
        )
    },
    "delivery": {
        "--delivery": dict(action="store_true", help="the inbox holds only later files")
    },
    "books": {
        "--books": dict(required=True, help="output folder of a kept settlement")
    },
    "terms": {
        "--category": dict(help="registry category"),
        "--daily-minimum": dict(type=Decimal, help="guaranteed amount per working day"),
        "--weekly-off": dict(type=int, nargs="*", help="weekdays off, Monday being 0"),
        "--excluded-codes": dict(type=int, nargs="*", help="codes of test machines"),
        "--cancelled-statuses": dict(
            nargs="*", help="print statuses that earn nothing"
        ),
        "--reject-unrated": dict(
            action="store_const", const=True, help="fail on an unrated type"
        ),
        "--max-period-days": dict(type=int, help="fail on a longer period"),
    },
    "pdf": {"--pdf": dict(action="store_true", help="also typeset each page as PDF")},
    "period": {
        "--period": dict(type=date.fromisoformat, nargs=2, metavar=("FIRST", "LAST"))
    },
    "months": {
        "--months": dict(
            type=_month, nargs="+", metavar="YYYY-MM", help="close these, even again"
        ),
        "--months-per-step": dict(type=int, default=month_close.MONTHS_PER_STEP),
    },
    "stream": {
        "--interval": dict(
            help="keep running and look for input this often, e.g. '5 minutes'"
        ),
        "--files-per-batch": dict(
            type=int, help="take a backlog in batches of this size"
        ),
    },
    "name": {"name": dict(choices=QUERIES, metavar="NAME", help="one of %(choices)s")},
}


@dataclass(frozen=True)
class _Run:
    """Lazy access to the inputs specified on the command line."""

    spark: SparkSession
    args: Namespace

    def table(self, name: str) -> DataFrame:
        return Tables(self.spark, self.args.tables).checked(name)

    def stream(self, name: str) -> DataFrame:
        return Tables(self.spark, self.args.tables).stream(
            name, self.args.files_per_batch
        )

    def terms(self, defaults: Terms = STANDING_TERMS) -> Terms:
        overrides = {
            field.name: getattr(self.args, field.name) for field in fields(Terms)
        }
        return replace(
            defaults, **{name: v for name, v in overrides.items() if v is not None}
        )

    def contract(self) -> Contract:
        tables = map(self.table, ("machine_registry", "rate_card", "public_holidays"))
        return Contract(*tables, self.terms())

    def kept_contract(self) -> Contract:
        """Return the contract saved in the output, with command-line overrides applied."""
        snapshot = Snapshot(self.spark, self.args.output)
        if self.args.tables and not has_ledger(snapshot):
            return self.contract()
        saved_contract = load_saved_contract(snapshot)
        base_contract = self.contract() if self.args.tables else saved_contract
        return replace(base_contract, terms=self.terms(saved_contract.terms))

    def exports(self, files: WatchedInbox | None = None) -> DataFrame | WatchedInbox:
        files = files or read_inbox(self.spark, self.args.inbox)
        return files.transform(convert_workbooks) if self.args.workbooks else files

    def documents(self) -> DataFrame:
        return read_registry_folder(self.spark, self.args.registry)

    def end_to_end(self, job: Callable[..., Snapshot], **overrides) -> None:
        args = self.args
        options = from_files.Options(
            terms=self.terms(),
            rates=self.table("rate_card") if args.tables else None,
            holidays=self.table("public_holidays") if args.tables else None,
            read_sheet=read_first_sheet if args.workbooks else None,
            lenient=args.lenient,
            strict=args.strict,
        )
        job(
            self.spark,
            args.inbox,
            args.registry,
            args.output,
            replace(options, **overrides),
        )

    def follow_log(self, job: Callable[..., Snapshot], *table_names: str) -> None:
        inputs = [self.stream("print_log"), *map(self.table, table_names)]
        job(*inputs, self.args.output, self.terms(), self.args.interval)


_parser = ArgumentParser(prog="kioskledger", description=__doc__)
_commands = _parser.add_subparsers(required=True, metavar="COMMAND")


def _register_command(*option_groups: str) -> Callable:
    """Register a function as a subcommand named after it, with its docstring as help text."""

    def register(handler: Callable[[_Run], None]) -> Callable[[_Run], None]:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="the job's output folder"
        )
        for group in option_groups:
            for flag, settings in _OPTIONS[group].items():
                subparser.add_argument(flag, **settings)
        subparser.set_defaults(command=handler)
        return handler

    return register


@_register_command("inbox", "registry", "prices", "strict", "pdf", "terms")
def _report(run: _Run) -> None:
    """Build the wide ledger and its HTML report from raw exports."""
    run.end_to_end(from_files.run_report, typeset=typeset_pdf if run.args.pdf else None)


@_register_command("inbox", "registry", "prices", "strict", "terms")
def _statements(run: _Run) -> None:
    """Build the ledger, summary and per-machine statements from raw exports."""
    run.end_to_end(from_files.run_statements)


@_register_command("inbox", "registry", "prices", "strict", "terms")
def _keep(run: _Run) -> None:
    """Sync the published statements with the current inbox and registry."""
    snapshot = Snapshot(run.spark, run.args.output)
    overrides = {}
    if has_ledger(snapshot):
        saved = load_saved_contract(snapshot)
        pricing = (
            {}
            if run.args.tables
            else {"rates": saved.rates, "holidays": saved.holidays}
        )
        overrides = {"terms": run.terms(saved.terms), **pricing}
    run.end_to_end(from_files.keep_statements, **overrides)


@_register_command("tables", "period", "terms")
def _settle(run: _Run) -> None:
    """Build the ledger, summary and per-machine statements from the print log."""
    log, args = run.table("print_log"), run.args
    publish_ledger(log, run.contract(), args.output, args.period, with_statements=True)


@_register_command("tables", "months", "terms")
def _close(run: _Run) -> None:
    """Close all open months, or rerun the close for the specified months."""
    log, args = run.table("print_log"), run.args
    month_close.close_months(
        log, run.contract(), args.output, args.months, args.months_per_step
    )


@_register_command("inbox", "contract", "terms")
def _refresh(run: _Run) -> None:
    """Merge new exports into the ledger stored in the output folder."""
    upkeep.refresh_ledger(
        run.exports(), run.kept_contract(), run.args.output, run.args.lenient
    )


@_register_command("inbox", "contract", "delivery", "terms")
def _correct(run: _Run) -> None:
    """Sync a ledger with its inbox, including overwritten and deleted exports."""
    contract, args = run.kept_contract(), run.args
    if not Snapshot(run.spark, args.output).version:
        publish_ledger(run.table("print_log"), contract, args.output)
    job = upkeep.correct_ledger if args.delivery else upkeep.mirror_inbox
    job(run.exports(), contract, args.output, args.lenient)


@_register_command("inbox", "tables", "terms")
def _already_loaded(run: _Run) -> None:
    """List inbox records that are already in the print log, without loading anything."""
    inboxes = {run.args.inbox: run.exports()}
    args = run.args
    duplicates = already_loaded(
        inboxes, run.table("print_log"), run.terms(), args.lenient
    )
    with publishing(run.spark, args.output) as txn:
        txn.replace("already_loaded", duplicates)


@_register_command("contract", "terms")
def _restate(run: _Run) -> None:
    """Apply the current registry, rates, holidays and terms to the stored ledger."""
    upkeep.restate_ledger(run.kept_contract(), run.args.output)


@_register_command("books")
def _adjustments(run: _Run) -> None:
    """List each machine's amount payable and how much it changed in the last run."""
    with publishing(run.spark, run.args.output) as txn:
        txn.replace(
            "adjustments", read_last_adjustments(Snapshot(run.spark, run.args.books))
        )


@_register_command("books")
def _withdrawal_impact(run: _Run) -> None:
    """List each settled export's earnings and the impact of removing it from the inbox."""
    with publishing(run.spark, run.args.output) as txn:
        txn.replace(
            "withdrawal_impact", trace_exports(Snapshot(run.spark, run.args.books))
        )


@_register_command("tables", "terms")
def _reconcile(run: _Run) -> None:
    """Reconcile the print log and both ledgers using monthly control totals."""
    reconcile.reconcile_ledgers(run.table("print_log"), run.contract(), run.args.output)


@_register_command("tables", "terms")
def _payments(run: _Run) -> None:
    """Reconcile payments against closed months, and report amounts due and overpaid."""
    transfers = run.table("payments")
    log = run.table("print_log")
    payments.reconcile_payments(transfers, log, run.contract(), run.args.output)


@_register_command("inbox")
def _ingest(run: _Run) -> None:
    """Load new exports into a typed table, and quarantine invalid input."""
    ingest.load_exports(run.exports(), run.args.output, run.args.lenient)


@_register_command("inbox")
def _recover(run: _Run) -> None:
    """Load records with nonstandard headers or time formats into a ledger or ingested table."""
    recovery.recover_exports(run.exports(), run.args.output)


@_register_command("tables", "terms")
def _clean(run: _Run) -> None:
    """Publish the counted prints without personal data."""
    ingest.publish_clean_prints(run.table("print_log"), run.args.output, run.terms())


@_register_command("tables", "terms")
def _draft_registry(run: _Run) -> None:
    """Draft a JSON registry from the print log."""
    registry.publish_registry_draft(
        run.table("print_log"), run.args.output, run.terms()
    )


@_register_command("tables", "registry")
def _merge_registry(run: _Run) -> None:
    """Merge edited documents into the stored registry."""
    registry.merge_registry(
        run.table("machine_registry"), run.documents(), run.args.output
    )


@_register_command("registry")
def _registry_history(run: _Run) -> None:
    """Publish each record's change history from the registry documents."""
    registry.publish_history(run.documents(), run.args.output)


@_register_command("tables", "terms")
def _forecast(run: _Run) -> None:
    """Backtest an earnings forecast on the last two weeks, and report the error."""
    models.publish_forecast(run.table("print_log"), run.contract(), run.args.output)


@_register_command("tables", "terms")
def _segments(run: _Run) -> None:
    """Cluster machines by their hours of use."""
    models.publish_segments(run.table("print_log"), run.args.output, run.terms())


@_register_command("tables", "terms")
def _risk(run: _Run) -> None:
    """Train a cancellation risk model, and evaluate its ranking on the last two weeks."""
    models.publish_risk(run.table("print_log"), run.args.output, run.terms())


@_register_command("inbox", "stream", "terms")
def _stream_inbox(run: _Run) -> None:
    """Append the counted prints from incoming exports to a table."""
    files = run.exports(
        stream_inbox(run.spark, run.args.inbox, run.args.files_per_batch)
    )
    intake.watch_inbox(
        files, run.args.output, run.terms(), run.args.interval, run.args.lenient
    )


@_register_command("tables", "stream", "terms")
def _stream_ledger(run: _Run) -> None:
    """Update the daily ledger incrementally from the print log stream."""
    log = run.stream("print_log")
    settlement.keep_ledger(log, run.contract(), run.args.output, run.args.interval)


@_register_command("tables", "stream", "terms")
def _stream_resettle(run: _Run) -> None:
    """Recompute machine settlements as registry documents arrive."""
    documents = run.stream("registry_files")
    log = run.table("print_log")
    resettle.resettle_on_edits(
        documents, log, run.contract(), run.args.output, run.args.interval
    )


@_register_command("tables", "stream", "terms")
def _stream_counts(run: _Run) -> None:
    """Maintain running counts and commission per machine, document type and day."""
    run.follow_log(settlement.keep_daily_counts, "rate_card")


@_register_command("tables", "stream", "terms")
def _stream_minimum(run: _Run) -> None:
    """Emit an event when a machine's earnings reach the daily minimum."""
    run.follow_log(settlement.signal_minimum_reached, "rate_card")


@_register_command("tables", "stream", "terms")
def _stream_unique(run: _Run) -> None:
    """Deduplicate the print stream."""
    run.follow_log(intake.pass_unique_prints)


@_register_command("tables", "stream", "terms")
def _stream_undeployed(run: _Run) -> None:
    """Raise an alert for each print from a site that is not deployed."""
    run.follow_log(intake.alert_undeployed, "machine_registry")


@_register_command("tables", "stream", "terms")
def _stream_silences(run: _Run) -> None:
    """Detect machines that stop printing for days."""
    run.follow_log(activity.watch_silences)


@_register_command("tables", "stream", "terms")
def _stream_spells(run: _Run) -> None:
    """Group prints into sessions of continuous use."""
    run.follow_log(activity.keep_busy_spells)


@_register_command("tables", "stream", "terms")
def _stream_bursts(run: _Run) -> None:
    """Detect 30-minute windows in which most attempts are cancelled."""
    run.follow_log(activity.watch_cancellations)


@_register_command("name", "tables")
def _query(run: _Run) -> None:
    """Run a predefined query with the default terms, save the result and show a few rows."""
    Tables(run.spark, run.args.tables).check_present(*TABLE_SCHEMAS)
    result = QUERIES[run.args.name](run.spark, run.args.tables)
    with publishing(run.spark, run.args.output) as txn:
        txn.replace(run.args.name, result).show()


@_register_command()
def _compact(run: _Run) -> None:
    """Compact each table's accumulated revisions and small files; stop the job first."""
    with publishing(run.spark, run.args.output) as txn:
        for name in txn:
            txn.compact(name)


@_register_command()
def _outputs(run: _Run) -> None:
    """List the current output folders, including per-code folders, without running a job."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, then print its current output paths."""
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kioskledger").setLevel(logging.INFO)
    spark = spark or build_session()
    args.command(_Run(spark, args))
    snapshot = Snapshot(spark, args.output)
    for name in snapshot:
        refer_to_index = name + INDEX in snapshot and args.command is not _outputs
        for folder in (
            [f"see {name}{INDEX}, or run outputs"]
            if refer_to_index
            else snapshot.folders(name)
        ):
            print(name, folder, sep="\t")
