"""Published config snapshots after every batch of updates."""

import datetime as dt

from eventide.operators.config import snapshots
from eventide.sources.tables import SCHEMAS
from eventide.streaming.config_snapshots import read_snapshots, snapshot_publisher

START = dt.datetime(2026, 3, 2)


def _updates(spark, rows):
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    return spark.createDataFrame(
        [(i, name, value, at(valid), seq, at(received)) for i, name, value, valid, seq, received in rows],
        SCHEMAS["config_updates"],
    )


def _seconds(rows):
    s = lambda t: None if t is None else int((t - START).total_seconds())
    return sorted((s(r.as_of), s(r.valid_to), r.config) for r in rows)


def test_every_batch_publishes_the_snapshots_so_far(spark, tmp_path):
    # Made-up updates: id, name, value, valid from, version, received.
    batches = [
        [(1, "rate", 10, 0, 1, 0), (2, "fee", 5, 10, 1, 10), (2, "fee", 5, 10, 1, 10)],
        [],
        [(3, "rate", None, 20, 2, 20), (4, "fee", None, 30, 2, 30)],
        # Late: one between two instants, one that loses and one that wins at a known instant.
        [(5, "rate", 15, 5, 1, 40), (6, "fee", 7, 10, 0, 41), (7, "fee", 8, 30, 3, 42)],
        # Repeated, and earlier than all before.
        [(1, "rate", 10, 0, 1, 0), (8, "cap", 1, -10, 1, 50)],
    ]
    table = str(tmp_path / "table")
    publish = snapshot_publisher(spark, table)
    for k, rows in enumerate(batches):
        publish(_updates(spark, rows), k)
        if k == 2:
            publish(_updates(spark, rows), k)  # replayed after a restart
        so_far = _updates(spark, [r for b in batches[: k + 1] for r in b])
        assert _seconds(read_snapshots(spark, table).collect()) == _seconds(snapshots(so_far).collect())
        if k == 2:
            assert _seconds(read_snapshots(spark, table).collect()) == [
                (0, 10, {"rate": 10}),
                (10, 20, {"rate": 10, "fee": 5}),
                (20, 30, {"fee": 5}),
                (30, None, None),
            ]
