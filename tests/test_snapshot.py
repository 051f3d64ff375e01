"""The saved points against a replay of the whole write log."""

import pytest

from pagemetrics.plans import scans, snapshot, store


def rows(df):
    return {tuple(repr(v) for v in r) for r in df.collect()}


@pytest.mark.parametrize("steps", [["2025-05-12 00:00:00"], ["2025-04-01 00:00:00", "2025-05-12 00:00:00", "2025-05-12 00:00:00", "2025-06-01 00:00:00"]])
def test_steps_give_the_whole_replay(spark, sf001, scratch, steps):
    path, seen = f"{scratch}/points", {}
    for until in [*steps, None]:
        for r in snapshot.refresh(spark, sf001, path, until).collect():
            key = (r["db_name"], r["retention_policy"], r["series_key"], r["time_ns"], r["field"])
            assert r["change"] == ("changed" if key in seen else "added") and (r["old_value"] is None or r["old_value"] == seen[key])
            seen[key] = r["new_value"]
    whole = store.stored_points(spark, sf001).select(*store.APPLIED_COLUMNS)
    saved = snapshot.read_snapshot(spark, path).select(*store.APPLIED_COLUMNS)
    assert rows(saved) == rows(whole) and saved.count() == whole.count() == len(seen)
    files = sorted(snapshot.read_snapshot(spark, path).inputFiles())
    assert snapshot.refresh(spark, sf001, path).count() == 0
    assert sorted(snapshot.read_snapshot(spark, path).inputFiles()) == files


def test_time_range_opens_only_its_days(spark, sf001, scratch):
    snapshot.refresh(spark, sf001, scratch + "/p")
    got = scans.scan_time_range(spark, sf001, snapshot=scratch + "/p")
    assert rows(got) == rows(scans.scan_time_range(spark, sf001)) and got.count() > 100
    days = {f.split("point_day=")[1][:10] for f in got.inputFiles()}
    assert min(days) == "2025-03-10" and max(days) == "2025-03-24"


def test_stopped_refresh_is_repeated(spark, sf001, scratch, monkeypatch):
    path, until = scratch + "/p", "2025-05-12 00:00:00"
    snapshot.refresh(spark, sf001, path, until)
    before = rows(snapshot.read_snapshot(spark, path))
    monkeypatch.setattr(snapshot, "_add", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        snapshot.refresh(spark, sf001, path)
    monkeypatch.undo()
    assert rows(snapshot.read_snapshot(spark, path)) == before
    snapshot.refresh(spark, sf001, path)
    assert snapshot.read_snapshot(spark, path).count() == store.stored_points(spark, sf001).count()
