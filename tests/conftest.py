from contextlib import contextmanager

import pytest

from clientele.runtime import build_session
from clientele.sources.folders import VersionLog
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a folder of small input tables that cover edge cases."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=7)
    return str(folder)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def data_dir(tmp_path) -> str:
    return str(tmp_path / "input")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that fails a job just before it commits to the given table."""
    original_add = VersionLog.add

    @contextmanager
    def inject_failure(table: str, version: int | None = None):
        def add_or_fail(self, record, after=None):
            if self.folder.path.endswith(f"/{table}") and version in (
                None,
                (after or 0) + 1,
            ):
                raise RuntimeError("stopped for the test")
            original_add(self, record, after)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(VersionLog, "add", add_or_fail)
            yield

    return inject_failure
