import os
import tempfile

import pytest

from tessera.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tessera-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": ckpt,
                               "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tessera-test-")


@pytest.fixture()
def cut_files(spark, monkeypatch):
    """CSV files of a few kB count as large, and a task reads no more than that."""
    from tessera.sources import csv_records, delimited
    monkeypatch.setattr(delimited, "LARGE_FILE_BYTES", 2000)
    monkeypatch.setattr(csv_records, "CHUNK_BITS", 3)
    settings = {"spark.sql.files.maxPartitionBytes": "4000b", "spark.sql.files.openCostInBytes": "1b",
                "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)
