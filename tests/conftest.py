import pytest

from tests import made_up
from tests.support import get_local_session, get_test_data_dir


@pytest.fixture(scope="session")
def spark():
    return get_local_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset (about 1,000 clients)."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    table_names = ["client_months", "export_lines", "month_corrections", "model_scores"]
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(table_names, ())
    )


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
