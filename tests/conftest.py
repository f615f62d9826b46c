from __future__ import annotations

import os

import pytest

from askloom.session import build_session
from askloom.sinks.batched import BatchedTable
from tests.odd_account import generate_edge_case_account
from tests.plain_archives import ReferencePulls
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--odd-seed",
        type=int,
        default=1,
        help="seed of the made-up account that jobs are checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample downloads for about 100 surveys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(request):
    return generate_edge_case_account(request.config.getoption("--odd-seed"))


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture
def interrupted(monkeypatch):
    """Return a job runner that allows `writes_allowed` writes, then injects a failure just before or after the next."""

    def run_until_interrupted(job, writes_allowed, after_writing=False):
        original_add = BatchedTable.add
        remaining_writes = iter(range(writes_allowed))

        def add_or_fail(table, batch_id, *args, **kwargs):
            should_fail = (
                not table.has(batch_id) and next(remaining_writes, None) is None
            )
            if after_writing or not should_fail:
                original_add(table, batch_id, *args, **kwargs)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(BatchedTable, "add", add_or_fail)
            job()

    return run_until_interrupted


@pytest.fixture(scope="session")
def odd_pulls(spark, odd_tables, tmp_path_factory):
    return ReferencePulls(
        odd_tables["export_archives"], tmp_path_factory.mktemp("pulls")
    )
