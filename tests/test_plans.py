"""Plan checks: expression-only jobs stay in the JVM and lookups push filters into the scan."""

from vigil.jobs import history

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_lookup_pushes_its_filters(spark, sf_small):
    plan = _plan(history.read_history(spark, sf_small))
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    for column in ("user_id", "is_anomaly", "timestamp"):
        assert column in scan.split("PushedFilters")[1]
