"""Each job with reference SQL returns exactly the rows the SQL states."""

import pytest

from harvestry.plans import jobs
from harvestry.plans.reference_sql import REFERENCE_SQL
from tests.conftest import data_dir
from tests.helpers import TABLES, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(REFERENCE_SQL[name], root, TABLES)
    missing, extra = want - got, got - want
    assert not missing and not extra, (name, list(missing.items())[:3], list(extra.items())[:3])
