"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockflow.session import create_local_session
from stockflow.sources.filesystem import Folder

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR that whole queries run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST and a half-hour offset, which must not affect results."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_local_session(memory="4g", partitions=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--dataset")))


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], AbstractContextManager]:
    """Inject and expect a failure after a job writes files under a matching path, but before it commits them."""
    original_touch = Folder.touch

    @contextmanager
    def inject_failure(path_part: str) -> Iterator[None]:
        def touch_or_raise(folder: Folder, name: str) -> None:
            if path_part in folder.path:
                raise OSError("simulated stop")
            original_touch(folder, name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(Folder, "touch", touch_or_raise)
            yield

    return inject_failure
