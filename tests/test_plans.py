"""Test the physical plan properties that queries rely on to scale."""

import re
from collections import Counter

import pytest

from kioskledger.analysis.proposals import compare_terms
from kioskledger.analysis.sketches import arrival_lag
from kioskledger.operators.cleaning import issued_between
from kioskledger.operators.deployment import with_deployment
from kioskledger.operators.joins import broadcast_if_small
from kioskledger.operators.report import render_html_statements
from kioskledger.plans import (
    controls,
    costs,
    costs_sql,
    exports,
    ledgers,
    registry,
    usage,
)
from kioskledger.plans.inputs import load_ledger, load_log_and_contract, table
from kioskledger.sinks.csv_files import ranged_statements
from kioskledger.sources.exports import decode_exports
from kioskledger.sources.inbox import read_inbox
from kioskledger.storage.scratch import materialize_as_table
from kioskledger.terms import DEFAULT_HOLIDAYS, STANDING_TERMS
from tests.support import (
    assert_matches_sql,
    make_df_from_columns,
    make_df,
    registry_row,
)

LEDGER_QUERIES = [
    ledgers.wide_ledger,
    ledgers.floored_ledger,
    costs.payable_breakdown,
    costs.settlement_cube,
    costs.running_payable,
    costs.top_subsidised_machines,
    costs.terms_comparison,
    controls.late_print_restatement,
    controls.duplicate_overpayment,
    registry.unregistered_locations,
    usage.idle_streaks,
]
LOG_QUERIES = [
    controls.resent_exports,
    controls.export_serial_gaps,
    controls.audit_sample,
]


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def get_executed_nodes(df):
    """Run the query and return its plan nodes, including subqueries. Reused shuffles appear once."""

    def to_list(scala_seq):
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def walk(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        else:
            yield node.id(), node
            for child in to_list(node.children()) + to_list(node.subqueries()):
                yield from walk(child)

    df.collect()
    return dict(walk(df._jdf.queryExecution().executedPlan())).values()


def describe_executed_nodes(df):
    return [node.simpleString(100) for node in get_executed_nodes(df)]


def get_shuffle_row_counts(df):
    exchanges = [
        node for node in get_executed_nodes(df) if node.nodeName() == "Exchange"
    ]
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges]


@pytest.mark.parametrize(
    "query", [controls.export_serial_gaps, controls.documents_printed_twice]
)
def test_control_queries_shuffle_small_fraction_of_log(spark, sample_dir, query):
    log_row_count = table(spark, sample_dir, "print_log").count()
    assert sum(get_shuffle_row_counts(query(spark, sample_dir))) < log_row_count / 4


def test_arrival_lag_sketches_use_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr("kioskledger.analysis.sketches._MERGE_GROUPS", 4)
    prints = spark.range(50_000, numPartitions=32).selectExpr(
        "'hall' AS location",
        "timestamp_ntz'2024-01-01' AS issued_at",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id % 100) AS received_at",
    )
    *merge_stage_counts, scan_stage_count = get_shuffle_row_counts(arrival_lag(prints))
    assert scan_stage_count == 32 and 0 < max(merge_stage_counts) <= 2 * 4


def test_html_statements_are_preaggregated_by_day_before_final_shuffle(spark):
    lines = spark.range(3_000).selectExpr(
        "'hall' AS location",
        "date'2024-01-01' AS month",
        "date'2024-01-01' + int(id % 30) AS day",
        "id AS machine_code",
        "'<tr/>' AS markup",
    )
    final_shuffle_rows, _ = get_shuffle_row_counts(render_html_statements(lines))
    assert final_shuffle_rows <= 30


@pytest.mark.parametrize("query", LEDGER_QUERIES + LOG_QUERIES)
def test_log_is_scanned_once_without_python_udfs_or_nested_loop_joins(
    spark, sample_dir, query
):
    nodes = describe_executed_nodes(query(spark, sample_dir))
    assert (
        len([node for node in nodes if re.match(r"FileScan.*(issued_at|row_no)", node)])
        == 1
    )
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", "\n".join(nodes))


@pytest.mark.parametrize("query", [costs.running_payable, costs.payable_breakdown])
def test_dense_ledger_is_not_shuffled(spark, sample_dir, query):
    operators = [
        node.split()[0] for node in describe_executed_nodes(query(spark, sample_dir))
    ]
    assert "Exchange" not in operators[: operators.index("Generate")]


def test_statements_scan_and_shuffle_materialized_ledger_once(spark, awkward_dir):
    ledger = materialize_as_table(load_ledger(spark, awkward_dir))
    operator_counts = Counter(
        node.split()[0] for node in describe_executed_nodes(ranged_statements(ledger))
    )
    assert [operator_counts[name] for name in ("FileScan", "Exchange", "Window")] == [
        1,
        1,
        1,
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, explain):
    scan = re.search(
        r"FileScan.*print_log.*", explain(load_ledger(spark, sample_dir))
    ).group()
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", scan
    ).groups()
    assert (
        "Not(EqualTo(machine_code,9999))" in pushed_filters
        and "Not(EqualTo(print_status" in pushed_filters
    )
    expected_columns = [
        "location",
        "machine_code",
        "doc_type",
        "issued_at",
        "print_status",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns

    filtered_log = table(spark, sample_dir, "print_log").filter(
        issued_between(*DEFAULT_HOLIDAYS)
    )
    assert "LessThan(issued_at,2024-01-26T00:00)" in explain(filtered_log)


def test_small_exports_are_read_and_split_once_without_shuffling_content(
    spark, sample_dir, tmp_path, explain
):
    def explain_decode(files):
        return explain(decode_exports(files).filter("reason IS NOT NULL"))

    read_plan, listing_plan = explain_decode(read_inbox(spark, str(tmp_path))).split(
        "ArrowEvalPython"
    )
    archive_plan = explain_decode(table(spark, sample_dir, "export_files"))
    for plan in (
        read_plan,
        archive_plan,
        explain(exports.export_inventory(spark, sample_dir)),
    ):
        assert plan.count("tryValidateUTF8String") == 1
        assert not re.search("Exchange|Python", plan)
    assert "EndsWith(path" in listing_plan and "InArrow" not in listing_plan


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, explain):
    lookup = make_df_from_columns(spark, id=[1, 2], text=["x" * 1000, None])
    assert "Broadcast" in explain(
        spark.range(9).join(broadcast_if_small(lookup, 2000), "id")
    )
    assert "Broadcast" not in explain(
        spark.range(9).join(broadcast_if_small(lookup, 1000), "id")
    )


def test_hot_key_triggers_skew_join_when_registry_is_not_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    sites = make_df(
        spark, "machine_registry", [registry_row("hall"), registry_row("0")]
    )
    prints = spark.range(20_000).selectExpr(
        "id", "if(id % 20 = 0, string(id), 'hall') AS location"
    )
    nodes = describe_executed_nodes(
        with_deployment(prints, sites, STANDING_TERMS.category)
    )
    assert any("SortMergeJoin(skew=true)" in node for node in nodes)


def test_terms_comparison_matches_sql_with_auto_broadcast_disabled(
    spark, awkward_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log, contract = load_log_and_contract(spark, awkward_dir)
    proposals = table(spark, awkward_dir, "contract_terms")
    comparison = compare_terms(
        log, contract.registry, contract.holidays, proposals, at_once=2
    )
    assert_matches_sql(comparison, awkward_dir, costs_sql.TERMS_COMPARISON)
