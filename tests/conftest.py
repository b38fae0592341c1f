import os
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_tables, write_tables
from tests.support import start_session
from tillrank.sources.topics import FolderTopic
from tillrank.storage import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory) -> dict[str, Path]:
    """Dataset directories for the plan tests. Only ``small`` and ``medium`` need TEST_DATA_DIR."""

    class LazyDataDirs(dict):
        def __missing__(self, size: str) -> Path:
            scale_factor = {"small": "sf0.001", "medium": "sf0.01"}[size]
            return Path(os.environ["TEST_DATA_DIR"]) / scale_factor

    return LazyDataDirs(
        awkward=write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def topic(folder) -> FolderTopic:
    return FolderTopic(folder / "topic")
