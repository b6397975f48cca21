"""Physical plan shape: pushed filters, pruned scans, no Python evaluation, top-k without a full sort."""

from __future__ import annotations

import helpers as H
from casewise.operators import audits as au
from casewise.operators import log_reports as lrep
from casewise.operators import ticket_reports as trep
from casewise.plans import log_cleaning as lc
from casewise.plans import log_table
from casewise.plans import reports as rp
from casewise.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_cutoff_reaches_the_scan_and_prunes_columns(spark):
    d = H.tables_dir("sf0.001")
    p = plan(lrep.log_kpis(rp._recent(spark, d)))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in p
    assert "user_agent" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_is_take_ordered_not_a_full_sort(spark):
    d = H.tables_dir("sf0.001")
    for df in (lrep.slowest_requests(read_table(spark, d, "support_logs")),
               trep.recent_tickets(read_table(spark, d, "support_tickets"))):
        p = plan(df)
        assert "TakeOrderedAndProject" in p


def test_no_python_evaluation_in_job_plans(spark):
    d = H.tables_dir("sf0.001")
    frames = [lc.clean_log_files(lc.read_uploads(spark, d)),
              rp.run_ticket_report(spark, d), rp.run_log_report(spark, d),
              au.ticket_backlog_by_day(read_table(spark, d, "support_tickets")),
              au.tickets_with_log_activity(read_table(spark, d, "support_tickets"),
                                           read_table(spark, d, "support_logs"))]
    for df in frames:
        p = plan(df)
        assert not any(n in p for n in PYTHON_NODES), p


def test_log_cleaning_moves_no_records(spark):
    d = H.tables_dir("sf0.001")
    df = lc.clean_log_files(read_table(spark, d, "log_files"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" not in optimized and "Aggregate [source_file" not in optimized
    physical = plan(df)
    assert "hashpartitioning(source_file" not in physical and "content" not in physical.split("Exchange")[-1]


def test_file_text_is_not_shuffled_when_upload_metadata_is_over_the_broadcast_limit(spark, scratch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    uploads = read_table(spark, H.tables_dir("sf0.01"), "log_files")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    try:
        for df in (lc.clean_log_files(uploads), log_table.pending_uploads(spark, uploads, f"{scratch}/table")):
            assert "Exchange hashpartitioning" not in plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_results_do_not_depend_on_partition_count(spark):
    d = H.tables_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(H.rows_of_spark(lc.clean_log_files(lc.read_uploads(spark, d))))
        H.assert_same_multiset(results[0], results[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
