"""The streams' stored tables after every micro-batch and after stops, against the batch jobs on the same rows."""

import itertools

import pytest
from pyspark.sql import functions as F

from vintagelab import jobs
from vintagelab.context import Sources
from vintagelab.sources.tables import ACQUISITION_TOUCHES, CARD_ACCOUNTS
from vintagelab.streaming import attribution, touches
from vintagelab.streaming.log import BatchLog, run_available

from tests.compare import assert_same

SLICES = 4


@pytest.fixture(scope="module")
def staged(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    src = Sources(spark, odd)
    for name, df, arrived in (("touches", src.touches, "ingested_at"), ("accounts", src.accounts, "loaded_at")):
        edges = [r[0] for r in df.select(F.explode(F.percentile(F.unix_micros(F.col(arrived).cast("timestamp")), [k / SLICES for k in range(SLICES + 1)]))).collect()]
        at = F.unix_micros(F.col(arrived).cast("timestamp"))
        for k, (low, high) in enumerate(itertools.pairwise(edges)):
            df.where(((at > low) if k else (at >= low)) & (at <= high)).coalesce(1).write.parquet(f"{root}/{name}/s{k}")
    return root


def stream(spark, staged, name, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{staged}/{name}/*")


class Stops:
    """A ``foreachBatch`` function that breaks off inside chosen calls."""

    def __init__(self, function, at):
        self.function, self.at, self.calls = function, at, 0

    def __call__(self, *args):
        self.calls += 1
        if self.calls in self.at:
            raise RuntimeError("stopped inside a micro-batch")
        return self.function(*args)


def run_until_done(make, checkpoint):
    """Start again on the same checkpoint after every stop; returns the number of stops."""
    for stops in itertools.count():
        try:
            run_available(make(), checkpoint)
            return stops
        except Exception as stopped:
            assert "stopped inside a micro-batch" in str(stopped)


def test_latest_touches_are_one_row_per_key_after_every_batch(spark, odd, staged, tmp_path):
    table, sizes = touches.latest_table(f"{tmp_path}/out"), []
    table._commit = Stops(table._commit, {2, 4})

    def update(changes, batch_id):
        table.upsert(changes, batch_id)
        rows = table.read(spark)
        sizes.append(rows.count())
        assert sizes[-1] == rows.select("customer_id", "acquired_on").distinct().count()

    make = lambda: touches.latest_touch_stream(stream(spark, staged, "touches", ACQUISITION_TOUCHES)).writeStream.outputMode("update").foreachBatch(update)
    assert run_until_done(make, f"{tmp_path}/checkpoint") == 2
    assert len(sizes) >= SLICES and sizes == sorted(sizes)
    assert_same(table.read(spark), jobs.latest_touch_per_day(spark, odd).toPandas())


def test_attributed_accounts_survive_stops_between_their_tables(spark, odd, staged, tmp_path):
    updater = attribution.AttributionUpdater(f"{tmp_path}/tables")
    updater.accounts.upsert = Stops(updater.accounts.upsert, {1, 3})
    make = lambda: attribution.attribution_events(stream(spark, staged, "accounts", CARD_ACCOUNTS), stream(spark, staged, "touches", ACQUISITION_TOUCHES)).writeStream.foreachBatch(updater)
    assert run_until_done(make, f"{tmp_path}/checkpoint") == 2
    assert_same(updater.result(spark), jobs.account_channel(spark, odd).toPandas())


def test_every_event_is_emitted_once_as_its_first_copy(spark, odd, staged, tmp_path):
    log = BatchLog(f"{tmp_path}/out")
    append = Stops(lambda updates, batch_id: log.write(touches.first_arrivals(updates), batch_id), {2})
    make = lambda: touches.redelivery_filter(stream(spark, staged, "touches", ACQUISITION_TOUCHES)).writeStream.outputMode("update").foreachBatch(append)
    assert run_until_done(make, f"{tmp_path}/checkpoint") == 1
    got = log.rows(spark, touches.EVENT_COLUMNS)
    assert got.count() == got.select("event_id").distinct().count()
    assert_same(got, jobs.dedupe_touch_events(spark, odd).toPandas())
