"""Plan shapes that matter at scale: column pruning at the scan, a single
shuffle for the live table, bounded top-k, broadcast lookups and no Python
evaluation in the hot path."""

import contextlib
import io

import pytest

from quarry.plans import analysis, quality, statistics
from quarry.plans.incidents import load_live
from tests.support import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sf(spark):
    return data_dir("sf0.001")


def test_live_reads_only_core_columns_and_shuffles_once(spark, sf):
    text = plan(load_live(spark, sf))
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "summary" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "received_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_is_bounded(spark, sf):
    assert "TakeOrderedAndProject" in plan(analysis.top_countries(spark, sf))


def test_lumping_broadcasts_the_kept_keys(spark, sf):
    assert "BroadcastHashJoin" in plan(analysis.lumped_group_counts(spark, sf))


@pytest.mark.parametrize("query", [
    analysis.attack_type_shares, analysis.deadliest_known_groups, analysis.region_weapon_crosstab,
    quality.missing_counts, quality.summary_by_column, statistics.correlation_matrix,
    statistics.killed_density_by_group,
])
def test_no_python_evaluation(spark, sf, query):
    text = plan(query(spark, sf))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_no_job_pairs_rows_or_runs_python(spark, sf):
    from quarry.jobs import JOBS

    bad = {}
    for name, job in JOBS.items():
        text = plan(job(spark, sf))
        found = [k for k in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
                 if k in text]
        if found:
            bad[name] = found
    assert bad == {}
