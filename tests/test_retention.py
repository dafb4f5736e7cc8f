"""Tests for history retention. All rows are synthetic."""

from __future__ import annotations

from datetime import UTC

import pytest

from senseweave.plans.retention import expire_history
from senseweave.sources.storage import StoragePath
from tests.building import timestamp_at, make_gps_fix, update, write_tables


def test_expired_rows_and_their_replies_are_removed_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in",
        gps_fixes=[
            make_gps_fix(1, 59.9),
            make_gps_fix(2, 60),
            make_gps_fix(2, 60),
            make_gps_fix(3, 0, captured_at=None),
        ],
        context_updates=[update(45), update(0) | {"context_id": "ctx_1"}],
        media_files=[
            {"file_id": n, "user_id": "ann", "modified_at": timestamp_at(n)}
            for n in (1, 99)
        ],
        media_replies=[{"reply_id": n, "file_id": n} for n in (1, 99, 1000)],
    )
    store_dir = str(tmp_path / "store")
    cutoff = timestamp_at(60).replace(tzinfo=UTC)
    original_move_to = StoragePath.move_to

    def fail_on_replies_move(source, target):
        if "media_replies" in target.absolute():
            raise OSError("The machine went down.")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "move_to", fail_on_replies_move)
        expire_history(spark, data_dir, store_dir, cutoff)
    assert sorted(expire_history(spark, data_dir, store_dir, cutoff).collect()) == [
        ("context_updates", "ann", 1, 1, 1, None),
        ("gps_fixes", "ann", 1, 3, 1, timestamp_at(60)),
        ("media_files", "ann", 1, 1, 0, timestamp_at(99)),
        ("media_replies", "ann", 1, 1, 0, timestamp_at(99)),
        ("media_replies", "unknown", 0, 1, 1, None),
    ]
    assert {
        row.removed for row in expire_history(spark, store_dir, cutoff=cutoff).collect()
    } == {0}
    with pytest.raises(FileExistsError):
        expire_history(spark, data_dir, store_dir)
