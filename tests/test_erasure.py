"""Erasing an account leaves no row of it, and every other row as it was."""

import pytest

from support import assert_same_rows, duck
from vigil.jobs import erasure
from vigil.session import fresh_folder
from vigil.sources.tables import table_path


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "sf_odd"])
def test_report_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(erasure.erase_account(spark, root), duck(root, erasure.ERASE_ACCOUNT_SQL))


def test_second_run_removes_nothing_and_others_stay(spark, sf_odd):
    first, second = (fresh_folder(spark, "erased") for _ in range(2))
    before = {r["table_name"]: r for r in erasure.erase(spark, sf_odd, first, 7).collect()}
    again = {r["table_name"]: r for r in erasure.erase(spark, first, second, 7).collect()}
    assert sum(r["removed"] for r in before.values()) > 0
    assert all(r["removed"] == 0 and r["kept"] == before[name]["kept"] for name, r in again.items())
    for name in erasure.TABLES:
        old, new = (spark.read.parquet(table_path(folder, name)) for folder in (sf_odd, first))
        assert old.columns == new.columns and new.exceptAll(old).isEmpty()
