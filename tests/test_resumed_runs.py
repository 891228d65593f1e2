"""A backfill stopped at any write and started again ends like one that was never stopped."""

import collections

import pytest

from wattline import jobs
from wattline.plans import backfill as backfills
from wattline.sources import store as stores
from wattline.sources.store import DayStore
from wattline.sources.tables import Tables


def rows_of(df):
    return collections.Counter(map(tuple, df.collect()))


def run(spark, folder, root):
    t = Tables(spark, folder)
    store = DayStore(spark, f"{root}/store", base=t.meter_readings)
    done = backfills.backfill(spark, store, t.plant_units, t.fetch_responses, t.feed_rows, jobs.BACKFILL_START, jobs.AS_OF,
                              f"{root}/log", days_per_commit=80, progress=f"{root}/progress")
    return rows_of(done.appended), rows_of(store.readings()), rows_of(stores.read_day_log(spark, f"{root}/log"))


@pytest.fixture(scope="module")
def unbroken(spark, odd, tmp_path_factory):
    return run(spark, odd, str(tmp_path_factory.mktemp("unbroken")))


@pytest.mark.parametrize("owner,name,call", [
    (backfills, "stage_days", 2), (stores, "replace_log_days", 1), (backfills, "commit_days", 1)])
def test_stopped_run_goes_on(spark, odd, scratch, monkeypatch, unbroken, owner, name, call):
    calls, real = [], getattr(owner, name)

    def stopping(*args):
        calls.append(1)
        if len(calls) == call:
            real(*args)
            raise InterruptedError
        return real(*args)

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, stopping)
        with pytest.raises(InterruptedError):
            run(spark, odd, scratch)
    assert run(spark, odd, scratch) == unbroken
