from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from holdfast import runtime
from holdfast.runtime import session_builder
from holdfast.sources.workspace import Workspace
from tests import awkward_data
from tests.support import LARGE_DATA_CONF, get_physical_plan


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone with daylight saving time to verify that results do not depend on the session time zone.
    session = (
        session_builder("holdfast-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Apply `LARGE_DATA_CONF` for the duration of a test."""
    for name, value in LARGE_DATA_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_CONF:
        spark.conf.unset(name)


@pytest.fixture
def small_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Repartition even tiny inputs across three tasks before grouping, to exercise the large-input path."""
    monkeypatch.setattr(runtime, "MAX_GROUPED_ROWS", -1)
    monkeypatch.setattr(runtime, "_grouping_tasks", lambda *_: 3)


@pytest.fixture
def stored_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame that a test checkpoints or writes to Parquet."""
    df_class = type(spark.range(0))
    plans = []
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def write_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def planted() -> pd.DataFrame:
    """Synthetic churn data with a `strong` and a `weak` predictor; `noise` and `constant` carry no signal."""
    rng = np.random.default_rng(5)
    strong, weak, noise = rng.normal(size=(3, 1500))
    churned = (
        rng.random(1500) < 1 / (1 + np.exp(1 - 2.5 * strong - 1.5 * (weak > 0)))
    ).astype("int32")
    columns = {
        "strong": strong,
        "weak": weak > 0,
        "noise": noise,
        "constant": 7,
        "churned": churned,
    }
    return pd.DataFrame({"customer_id": np.arange(1500), **columns})


def _get_sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 to sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
