"""Physical plans: expression-only jobs stay in the JVM; no single-task windows."""

import os

from rillet.plans import events, tallies, topic
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_expression_jobs_have_no_python(spark):
    root = os.path.join(data_root(), "sf0.001")
    for job in [events.map_rows, events.filter_rows, events.encode_messages, topic.parse_records,
                topic.side_output_tee, topic.keyed_process]:
        p = plan(job(spark, root))
        assert "Python" not in p and "ArrowEval" not in p, job.__name__


def test_scan_prunes_columns_and_pushes_filters(spark):
    root = os.path.join(data_root(), "sf0.001")
    p = plan(events.filter_rows(spark, root))
    assert "PushedFilters: [IsNotNull(session_id)]" in p
    assert "ReadSchema: struct<log_id:bigint,session_id:int,event_id:string>" in p


def test_rolling_windows_partitioned_by_key_and_block(spark):
    root = os.path.join(data_root(), "sf0.001")
    p = plan(tallies.rolling_reduce(spark, root))
    assert "SinglePartition" not in p.split("Window")[0]
    assert "_b" in p
