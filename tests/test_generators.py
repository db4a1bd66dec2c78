import datetime as dt

import pytest

from eventide.plans import generators as pg
from eventide.sources import generators as gen


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counter_generator_shape(spark, sf001, duck001):
    df = pg.counter_generator(spark, sf001)
    n, origin = duck001.execute("SELECT count(*), min(epoch_us(emitted_at)) FROM counter_values").fetchall()[0]
    rows = df.orderBy("value").collect()
    assert len(rows) == n
    assert rows[0].value == 0 and rows[-1].value == n - 1
    delta = rows[1].ts - rows[0].ts
    assert delta == dt.timedelta(seconds=2)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_generators_do_not_depend_on_partitioning(spark, parts):
    base = 1_700_000_000_000_000
    assert _rows(gen.counter(spark, 50, base, 1000, parts)) == _rows(gen.counter(spark, 50, base, 1000, 2))
    assert _rows(gen.random_strings(spark, 50, base, 7, partitions=parts)) == _rows(
        gen.random_strings(spark, 50, base, 7, partitions=2)
    )
    assert _rows(gen.trades(spark, 30, 1_700_000_000_000, 3, "arrival", parts)) == _rows(
        gen.trades(spark, 30, 1_700_000_000_000, 3, "arrival", 2)
    )


def test_numeric_strings_and_config_feed(spark):
    base = 1_700_000_000_000_000
    rows = gen.numeric_strings(spark, 3, base).orderBy("i").collect()
    assert [r.value for r in rows] == ["100000", "100001", "100002"]
    cfg = gen.config_feed(spark, 3, base).orderBy("seq").collect()
    assert [r.value for r in cfg] == [0, 5, 10]
    assert cfg[2].valid_from - cfg[0].valid_from == dt.timedelta(seconds=10)


def test_ticks_carry_their_epoch_millis(spark, sf001):
    from pyspark.sql import functions as F

    df = pg.tick_generator(spark, sf001)
    assert df.where(F.unix_millis("ts") != F.col("tick").cast("bigint")).count() == 0
    rows = df.orderBy("i").limit(2).collect()
    assert rows[1].ts - rows[0].ts == dt.timedelta(seconds=5)
    assert not df.where(F.col("tick").rlike("^[+-]|^0")).count()


def test_random_strings_cover_alphabet(spark):
    rows = gen.random_strings(spark, 4000, 0, seed=11, alphabet="ab€").collect()
    assert all(len(r.value) == 4 for r in rows)
    for pos in range(4):
        assert {r.value[pos] for r in rows} == set("ab€")
    with pytest.raises(ValueError):
        gen.random_strings(spark, 1, 0, alphabet="")


def test_trade_generator_laws(spark, sf001):
    df = pg.trade_generator(spark, sf001, seed=5)
    rows = df.collect()
    by_cycle = {}
    for r in rows:
        by_cycle.setdefault(r.cycle, []).append(r)
    ks = set()
    for cycle, slots in by_cycle.items():
        assert sorted(s.slot for s in slots) == [0, 1, 2, 3]
        powers = {s.trade // s.country for s in slots}
        assert len(powers) == 1
        p = powers.pop()
        ks.add(len(str(p)) - 1)
        assert p in [10**k for k in range(10)]
    assert ks == set(range(10))
    arrival = pg.trade_generator(spark, sf001, seed=5, variant="arrival").where("slot = 4").collect()
    assert all(r.country == 1 for r in arrival)
