"""Shared fixtures for the corpus tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from armwise import scratch
from armwise.llm import skew


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    """Return the directory of the 1,000-document test corpus."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> dict[int, str]:
    """Return the test corpus texts keyed by document ID."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(params=[False, True], ids=["small", "large"])
def any_size(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch, configure
) -> bool:
    """Run a test on both the default path and the large-table path (no broadcasts, salted keys)."""
    if request.param:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(scratch, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(skew, "ROWS_PER_GROUP", 3)
    return request.param
