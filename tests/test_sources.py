"""Tests for text file ingestion and stored tables. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from tastegrid.jobs.ingest import CurrentRatings, load_points
from tastegrid.operators.feedback import LOG_COLUMNS
from tastegrid.plans.staging import create_small_table
from tastegrid.sources.store import VersionedStore, publish_tables
from tests.support import collect_sorted_rows


def test_malformed_points_are_quarantined_with_raw_text(spark, tmp_path):
    (tmp_path / "file").write_text("0 0\n\n1 2 3\n1 x\n\t1e1  -.5\r\n")
    version = load_points(spark, f"{tmp_path}/file", f"{tmp_path}/out")
    assert collect_sorted_rows(version.read("points")) == [(1, [0, 0]), (5, [10, -0.5])]
    assert collect_sorted_rows(version.read("quarantine")) == [
        (3, "1 2 3", 3, "bad_length"),
        (4, "1 x", 2, "bad_token"),
    ]


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.current()
    publish_tables(str(tmp_path), numbers=spark.range(2))
    with pytest.raises(InterruptedError), store.publish() as version:
        version.write("numbers", spark.range(5))
        raise InterruptedError
    assert store.current().read("numbers").count() == 2
    publish_tables(str(tmp_path), numbers=spark.range(3))
    assert [version.read("numbers").count() for version in store.versions()] == [3, 2]


def test_prune_retains_versions_from_other_writers(spark, tmp_path):
    existing_version = publish_tables(str(tmp_path), numbers=spark.range(1))
    store = VersionedStore(spark, str(tmp_path))
    for step in range(4):
        with store.publish(step=step):
            pass
    store.prune(keep=1)
    assert [version.notes for version in store.versions()] == [{"step": 3}, {}]
    assert Path(existing_version.path("numbers")).exists()


def test_ratings_merge_is_order_independent_idempotent_and_validates_schema(
    spark, tmp_path
):
    older_batch = [(1, 7, 8, 2.0), (2, 7, 9, 1.0)]
    newer_batch = [(3, 7, 8, 5.0), (4, 7, 9, 0.0), (5, None, 8, 3.0)]
    table = CurrentRatings(spark, str(tmp_path))
    for batch in (newer_batch, older_batch, newer_batch):
        table.merge(create_small_table(spark, batch, LOG_COLUMNS))
    with pytest.raises(
        ValueError,
        match="seq must be bigint, but is missing; rating must be double, but is string",
    ):
        table.merge(
            create_small_table(
                spark, [(7, 8, "1")], "user_id long, item_id long, rating string"
            )
        )
    assert collect_sorted_rows(table.read()) == [(7, 8, 5.0, 1, 3), (7, 9, 1.0, 2, 2)]
