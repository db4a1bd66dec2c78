import pytest

from eventide.plans import config_jobs as cj
from tests.helpers import assert_same_rows, duck_rows, spark_rows

SQL_CHECKED = [
    ("config_versions", cj.config_versions, cj.CONFIG_VERSIONS_SQL),
    ("config_snapshots", cj.config_snapshots, cj.CONFIG_SNAPSHOTS_SQL),
    ("config_change_log", cj.config_change_log, cj.CONFIG_CHANGE_LOG_SQL),
    ("config_arrival_delay", cj.config_arrival_delay, cj.CONFIG_ARRIVAL_DELAY_SQL),
    ("broadcast_config_enrich", cj.broadcast_config_enrich, cj.BROADCAST_CONFIG_ENRICH_SQL),
    ("keyed_broadcast_enrich", cj.keyed_broadcast_enrich, cj.KEYED_BROADCAST_ENRICH_SQL),
    ("bucket_key_profile", cj.bucket_key_profile, cj.BUCKET_KEY_PROFILE_SQL),
    ("enriched_window_sums", cj.enriched_window_sums, cj.ENRICHED_WINDOW_SUMS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
def test_matches_sql(spark, sf001, duck001, name, fn, sql):
    assert_same_rows(spark_rows(fn(spark, sf001)), duck_rows(duck001, sql), name)


def test_late_config_impact_matches_sql(spark, sf001, duck001):
    got = spark_rows(cj.late_config_impact(spark, sf001))
    want = duck_rows(duck001, cj.LATE_CONFIG_IMPACT_SQL)
    assert want, "the sample should contain late config"
    assert_same_rows(got, want, "late_config_impact")


def test_live_config_walks_back_over_several_late_updates(spark):
    # Made-up feed: three updates of one setting; the last two reach the
    # consumer long after they take effect.
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 0, 0, 0)
    s = dt.timedelta(seconds=1)
    config = spark.createDataFrame(
        [
            (1, "rate", 10, t, 1, t),
            (2, "rate", 20, t + 10 * s, 2, t + 100 * s),
            (3, "rate", 30, t + 20 * s, 3, t + 200 * s),
            (3, "rate", 30, t + 20 * s, 3, t + 200 * s),
            (4, "other", None, t, 1, t),
        ],
        "update_id bigint, name string, value bigint, valid_from timestamp, seq bigint, received_at timestamp",
    )
    records = spark.createDataFrame(
        [(1, t + 25 * s, t + 26 * s), (2, t + 25 * s, t + 150 * s), (3, t + 25 * s, t + 300 * s), (4, t - s, t)],
        "record_id bigint, emitted_at timestamp, received_at timestamp",
    )
    from eventide.operators.config import truth_and_live

    got = {
        (r.record_id, r.name): (r.truth_value, r.live_value)
        for r in truth_and_live(records, "record_id", "emitted_at", "received_at", config, 2).collect()
    }
    assert got[(1, "rate")] == (30, 10)
    assert got[(2, "rate")] == (30, 20)
    assert got[(3, "rate")] == (30, 30)
    assert got[(1, "other")] == (None, None)
    assert not any(k[0] == 4 for k in got)
