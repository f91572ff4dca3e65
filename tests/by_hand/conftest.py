import pytest

from tallyhouse import Tables, Warehouse
from tests.helpers import append_raw_rows


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory, request):
    """Return a function that builds a model from the test module's `RAW` tables."""
    tmp_dir = tmp_path_factory.mktemp("by-hand")
    warehouse = Warehouse(spark, str(tmp_dir / "warehouse"), base=str(tmp_dir / "base"))
    append_raw_rows(warehouse, **request.module.RAW)
    return Tables(warehouse).build
