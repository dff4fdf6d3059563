"""Daily runs are idempotent and survive a crash between archive and purge."""

import datetime as dt
import tempfile

import pytest
from adlens.plans import backfill
from adlens.sources.tables import read_table

RUN = dt.date(2018, 1, 1)


def test_backfill_resumes_where_it_stopped(spark, sf001, monkeypatch):
    whole = sorted(backfill.collection_backfill(spark, sf001, until=dt.date(2018, 1, 2)).collect())
    by_table = {}
    for r in whole:
        assert r.rows_after == r.rows_before + r.rows_added - r.rows_removed
        assert by_table.get(r.table_name, r.rows_before) == r.rows_before
        by_table[r.table_name] = r.rows_after
    folder = tempfile.mkdtemp(prefix="adlens-backfill-")
    run, days = backfill.job_board_day, []

    def stop(store, pages, day):                     # the second date ends in an error after its changes
        changes = run(store, pages, day)
        days.append(day)
        if len(days) == 2:
            raise RuntimeError("stopped")
        return changes

    monkeypatch.setattr(backfill, "job_board_day", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        backfill.collection_backfill(spark, sf001, folder, dt.date(2018, 1, 2))
    assert sorted(backfill.collection_backfill(spark, sf001, folder, dt.date(2018, 1, 2)).collect()) == whole
    assert days == [dt.date(2018, 1, d) for d in (1, 2, 2)]
