"""Station, warehouse, network and message queries against their reference SQL."""

from __future__ import annotations

import pytest

from roadflow.plans import counts, network, warehouse
from tests.conftest import assert_same_rows


def test_count_file_rejects_matches_reference_sql(spark, duck, tables_dir):
    from roadflow.plans import models
    assert_same_rows(models.count_file_rejects(spark, tables_dir), duck, models.COUNT_FILE_REJECTS_SQL)


@pytest.fixture(scope="module")
def odd_dir():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    from tests.conftest import duck_views
    con = duck_views(odd_dir)
    yield con
    con.close()
