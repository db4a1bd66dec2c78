"""Versioned broadcast configuration.

A config feed is a table of updates ``(update_id, name, value, valid_from,
seq, received_at)``: from ``valid_from`` on, setting ``name`` has ``value``
(null clears it). Among updates of one name the one with the greatest
``(valid_from, seq, update_id)`` at or before an instant is in force.

The operators turn the feed into validity intervals, an effective change
log, full snapshots at every instant any setting changes, and as-of
enrichment of data rows with the snapshot in force at their time. None of
them broadcasts the feed blindly: it grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import epoch_us
from eventide.session import ship_package
from eventide.operators.ordered import (
    CHUNK_COL,
    cut_in_order,
    latest_version_asof,
    materialize,
    neighbor_in_order,
    position_in_order,
)

VERSION_ORDER = ("valid_from", "seq", "update_id")


def distinct_updates(config: DataFrame) -> DataFrame:
    """Exact repeated updates once (copies share their update_id)."""
    return config.dropDuplicates(["update_id"])


def versions(config: DataFrame) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of every update.

    ``valid_to`` is the ``valid_from`` of the next update of the same name
    in ``(valid_from, seq, update_id)`` order, null for the last. An update
    superseded at its own instant gets an empty interval.
    """
    updates = distinct_updates(config)
    nxt = neighbor_in_order(
        updates, ["name"], VERSION_ORDER, F.col("valid_from"), "valid_to", direction="next"
    )
    return nxt.select("update_id", "name", "seq", "value", "valid_from", "valid_to")


def effective_updates(config: DataFrame) -> DataFrame:
    """Per name and instant, the update that wins there (highest seq, then
    update_id). Columns: name, valid_from, seq, update_id, value, received_at."""
    updates = distinct_updates(config)
    win = updates.groupBy("name", "valid_from").agg(
        F.max(F.struct("seq", "update_id", "value", "received_at")).alias("_w")
    )
    return win.select(
        "name", "valid_from", "_w.seq", "_w.update_id", "_w.value", "_w.received_at"
    )


def change_log(config: DataFrame) -> DataFrame:
    """Effective changes per name: updates whose value differs (null-safely)
    from the previous effective value, which is null before the first."""
    eff = effective_updates(config)
    prev = neighbor_in_order(
        eff, ["name"], ["valid_from"], F.col("value"), "old_value"
    )
    return prev.where(~F.col("value").eqNullSafe(F.col("old_value"))).select(
        "name", "valid_from", "seq", "old_value", F.col("value").alias("new_value")
    )


def arrival_delays(config: DataFrame, late_after_ms: int = 10_000) -> DataFrame:
    """Per name: updates, late updates (received more than ``late_after_ms``
    after taking effect), the largest delay and the valid_from range."""
    updates = distinct_updates(config)
    delay_us = epoch_us("received_at") - epoch_us("valid_from")
    delay_ms = (delay_us / F.lit(1000)).cast("bigint")
    return updates.withColumn("_delay", delay_ms).groupBy("name").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(F.col("_delay") > late_after_ms, 1)).alias("late_updates"),
        F.max("_delay").alias("max_delay_ms"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
    )


_VERSION_VALUE = T.StructType(
    [
        T.StructField("value", T.LongType()),
        T.StructField("update_id", T.LongType()),
        T.StructField("received_us", T.LongType()),
    ]
)
_SCAN_SCHEMA = T.StructType(
    [
        T.StructField("as_of_us", T.LongType()),
        T.StructField("valid_to_us", T.LongType()),
        T.StructField("versions", T.MapType(T.StringType(), _VERSION_VALUE)),
    ]
)


def snapshot_versions(config: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """Full config snapshot at every distinct ``valid_from``.

    One row per instant: ``as_of``, ``valid_to`` (the next instant, null for
    the last) and ``versions``, a map from every name with an update so far
    to the update in force (value, update_id, received_at).

    The effective updates are cut into chunks of time and each chunk is
    scanned in order by an Arrow-batched function holding one entry per name.
    The settings in force when a chunk begins precede its updates as rows, so
    what a task holds is bounded by the number of setting names.
    """
    ship_package(config.sparkSession)
    eff = effective_updates(config).select(
        "name",
        epoch_us("valid_from").alias("vf_us"),
        "value",
        "update_id",
        epoch_us("received_at").alias("ra_us"),
    )
    chunked = cut_in_order(eff, ["vf_us"], n_chunks)
    rows = chunked.select(CHUNK_COL, "name", "vf_us", "value", "update_id", "ra_us")
    starts = chunked.groupBy(CHUNK_COL).agg(F.min("vf_us").alias("_first"))
    # One row per chunk: the chunk count is bounded by the shuffle partitions.
    following = F.broadcast(
        starts.select(CHUNK_COL, F.lead("_first").over(Window.orderBy(CHUNK_COL)).alias("next_us"))
    )
    ordered = (
        rows.unionByName(_settings_entering_chunks(rows))
        .join(following, CHUNK_COL)
        .repartition(CHUNK_COL)
        .sortWithinPartitions(CHUNK_COL, F.asc_nulls_first("vf_us"), "name")
    )

    def scan(batches):
        import pyarrow as pa

        value_type = pa.struct(
            [("value", pa.int64()), ("update_id", pa.int64()), ("received_us", pa.int64())]
        )
        out_type = pa.map_(pa.string(), value_type)
        out: list = []
        state: dict = {}
        chunk = following_us = pending = None

        def flush():
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in out], pa.int64()),
                    pa.array([r[1] for r in out], pa.int64()),
                    pa.array([r[2] for r in out], out_type),
                ],
                names=["as_of_us", "valid_to_us", "versions"],
            )

        def snapshot():
            return [
                (n, {"value": v[0], "update_id": v[1], "received_us": v[2]})
                for n, v in sorted(state.items())
            ]

        for batch in batches:
            cols = batch.to_pydict()
            for c, name, vf, value, uid, ra, next_us in zip(
                cols[CHUNK_COL], cols["name"], cols["vf_us"], cols["value"],
                cols["update_id"], cols["ra_us"], cols["next_us"],
            ):
                if c != chunk:
                    if pending is not None:
                        out.append((pending, following_us, snapshot()))
                        pending = None
                    chunk, following_us, state = c, next_us, {}
                if pending is not None and vf != pending:
                    out.append((pending, vf, snapshot()))
                pending = vf
                state[name] = (value, uid, ra)
            if len(out) >= 4096:
                yield flush()
                out = []
        if pending is not None:
            out.append((pending, following_us, snapshot()))
        if out:
            yield flush()

    scanned = ordered.mapInArrow(scan, _SCAN_SCHEMA)
    return scanned.select(
        F.timestamp_micros("as_of_us").alias("as_of"),
        F.timestamp_micros("valid_to_us").alias("valid_to"),
        F.transform_values(
            "versions",
            lambda k, v: F.struct(
                v["value"].alias("value"),
                v["update_id"].alias("update_id"),
                F.timestamp_micros(v["received_us"]).alias("received_at"),
            ),
        ).alias("versions"),
    )


def _settings_entering_chunks(updates: DataFrame) -> DataFrame:
    """Per chunk, the last earlier update of every name, with a null
    ``vf_us``: each update is repeated up to the chunk of its successor."""
    last = updates.groupBy(CHUNK_COL, "name").agg(F.max(F.struct("vf_us", "value", "update_id", "ra_us")).alias("_u"))
    end = updates.agg(F.max(CHUNK_COL)).first()[0]
    until = F.coalesce(F.lead(CHUNK_COL).over(Window.partitionBy("name").orderBy(CHUNK_COL)), F.lit(end))
    held = last.withColumn("_until", until).where(F.col("_until") > F.col(CHUNK_COL))
    return held.select(
        F.explode(F.sequence(F.col(CHUNK_COL) + 1, "_until")).alias(CHUNK_COL),
        "name",
        F.lit(None).cast("bigint").alias("vf_us"),
        "_u.value",
        "_u.update_id",
        "_u.ra_us",
    )


def snapshots(config: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """Config snapshot per distinct instant: as_of, valid_to and ``config``,
    the map of in-force values (cleared settings absent; empty map as null)."""
    snap = snapshot_versions(config, n_chunks)
    return snap.select("as_of", "valid_to", in_force_values("versions").alias("config"))


def in_force_values(versions: str) -> Column:
    """The values of a ``versions`` map without cleared settings; null when
    none is left."""
    values = F.map_filter(F.transform_values(versions, lambda k, v: v["value"]), lambda k, v: v.isNotNull())
    return F.when(F.size(values) > 0, values)


def attach_snapshot(
    data: DataFrame, time_col: str, snaps: DataFrame, n_chunks: int | None = None
) -> DataFrame:
    """Give every data row the snapshot in force at its ``time_col``.

    Finds the latest snapshot instant at or before the row's time (as-of
    scan over quantile chunks, so no side is broadcast blindly), then joins
    the snapshot on that instant. Rows before any config keep a null
    ``as_of``. No row is dropped or repeated.
    """
    instants = snaps.select(F.col("as_of").alias("valid_from"))
    located = latest_version_asof(
        data, epoch_us(time_col), instants, epoch_us("valid_from"),
        F.struct(F.col("valid_from").alias("as_of")), "_snap", n_chunks,
    ).withColumn("_as_of", F.col("_snap.as_of")).drop("_snap")
    return located.join(snaps.withColumnRenamed("as_of", "_as_of"), "_as_of", "left")


def changes_between(records: DataFrame, id_col: str, time_col: str, config: DataFrame) -> DataFrame:
    """Per record, the settings whose value differs from that at the record
    before it (by ``time_col``, then ``id_col``): ``id_col`` and ``changes``,
    a map to the new values, null where a setting is now unset. Records
    without a change have no row.

    Updates look for the first record that they reach, so no snapshot is made
    and the work grows with updates plus records.
    """
    # Looking forward is looking back on a reversed clock.
    back = F.struct((-epoch_us(time_col)).alias("time"), (-F.col(id_col)).alias("id"))
    reached = latest_version_asof(
        effective_updates(config).select("name", "valid_from", "value"),
        -epoch_us("valid_from"), records, -epoch_us(time_col), back, "_record",
    ).where(F.col("_record").isNotNull())
    # Of several updates between two records the last one counts.
    settled = reached.groupBy("name", (-F.col("_record.time")).alias("_t"), (-F.col("_record.id")).alias(id_col)).agg(
        F.max(F.struct("valid_from", "value")).alias("_u")
    ).select("name", "_t", id_col, "_u.value")
    walked = neighbor_in_order(settled, ["name"], ["_t", id_col, "name"], F.col("value"), "_old")
    changed = walked.where(~F.col("value").eqNullSafe(F.col("_old")))
    return changed.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("changes"))


def ranked_updates(config: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """Every distinct update with its ``position`` (1, 2, ...) in its name's
    ``(valid_from, seq, update_id)`` order."""
    return position_in_order(distinct_updates(config), ["name"], VERSION_ORDER, "position", n_chunks)


def latest_received(pending: DataFrame, ranked: DataFrame, arrival: str) -> DataFrame:
    """Lower every row's ``position`` to that of the latest update of its
    ``name``, at or before it, that had been received by ``arrival``; 0 if
    there is none.

    Blocks of 1, 2, 4, ... consecutive updates know their earliest receipt.
    A row steps back over blocks that double while they hold nothing
    received, then halves the block that does. A run of n updates that had
    not arrived thus takes about 2 log2(n) joins, however many rows ask.
    """
    blocks = [materialize(ranked.select("name", "position", F.col("received_at").alias("_earliest")))]
    unseen = F.col("_earliest") > F.col(arrival)
    rising, inside, none = pending, [], [pending.where("position < 1")]
    rising = rising.where("position >= 1")
    while not rising.isEmpty():
        k = len(inside)
        if k == len(blocks):
            half = blocks[-1]
            before = half.select("name", (F.col("position") + 2 ** (k - 1)).alias("position"), F.col("_earliest").alias("_before"))
            both = half.join(before, ["name", "position"], "left")
            blocks.append(materialize(both.select("name", "position", F.least("_earliest", "_before").alias("_earliest"))))
        met = materialize(rising.join(blocks[k], ["name", "position"]).withColumn("_unseen", unseen).drop("_earliest"))
        inside.append(met.where("not _unseen").withColumn("_level", F.lit(k)).drop("_unseen"))
        risen = met.where("_unseen").withColumn("position", F.col("position") - 2**k).drop("_unseen")
        none.append(risen.where("position < 1"))
        rising = risen.where("position >= 1")
    found = none[0]
    for rows in none[1:]:
        found = found.unionByName(rows)
    found = found.withColumn("position", F.lit(0).cast("bigint"))
    if not inside:
        return found
    falling = inside[0]
    for rows in inside[1:]:
        falling = falling.unionByName(rows)
    for k in range(len(inside) - 2, -1, -1):
        step = F.when((F.col("_level") > k) & unseen, 2**k).otherwise(0)
        met = falling.join(blocks[k], ["name", "position"]).withColumn("_step", step)
        falling = materialize(met.withColumn("position", F.col("position") - F.col("_step")).drop("_earliest", "_step"))
    return found.unionByName(falling.drop("_level"))


def prepare_live_lookup(config: DataFrame, n_chunks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Snapshot versions and ranked updates of a config feed, written once so
    that several lookups can share them."""
    return materialize(snapshot_versions(config, n_chunks)), materialize(ranked_updates(config, n_chunks))


def live_value_asof(
    data: DataFrame, event_ms: str, arrival: str, updates: DataFrame, out: str, n_chunks: int | None = None
) -> DataFrame:
    """Add ``out``: the value of one setting in force at ``event_ms`` (epoch
    ms) as far as its ``updates`` had been received by ``arrival``.

    A lookup over two times: of the updates whose ``valid_from`` is at or
    before the event and whose ``received_at`` is at or before the arrival,
    the one latest in version order counts. Null without one, or when it
    clears the setting.
    """
    ranked = materialize(ranked_updates(updates.withColumn("name", F.lit("")), n_chunks))
    # Whole milliseconds, rounded up: an event time may lie far outside what
    # microseconds can hold.
    from_ms = F.ceil(epoch_us("valid_from") / 1000).cast("bigint")
    version = F.struct(from_ms.alias("from_ms"), "position", "value", "received_at")
    located = materialize(latest_version_asof(data, F.col(event_ms), ranked, from_ms, version, "_truth", n_chunks))
    visible = F.coalesce(F.col("_truth.received_at") <= F.col(arrival), F.lit(True))
    seen = located.where(visible).withColumn(out, F.col("_truth.value")).drop("_truth")
    pending = located.where(~visible).withColumns({"name": F.lit(""), "position": F.col("_truth.position") - 1})
    live = latest_received(pending.drop("_truth"), ranked, arrival)
    values = ranked.select("position", F.col("value").alias(out))
    return seen.unionByName(live.join(values, "position", "left").drop("position", "name"))


def truth_and_live(
    records: DataFrame,
    id_col: str,
    time_col: str,
    arrival_col: str,
    config: DataFrame,
    n_chunks: int | None = None,
    prepared: tuple[DataFrame, DataFrame] | None = None,
    unseen_only: bool = False,
) -> DataFrame:
    """Per record and setting name: the value in force at ``time_col`` (the
    truth) and the value a live consumer had when the record arrived (the
    live value: only updates received at or before ``arrival_col`` count).

    The truth comes from the snapshot in force. When its update had not yet
    been received, ``latest_received`` finds the latest earlier one that had,
    for the few pairs that need it.

    ``prepared`` may pass the result of ``prepare_live_lookup(config)`` to
    reuse it across calls while the config is unchanged. ``unseen_only``
    leaves out the pairs whose truth had been received, where both values are
    the same; they are then never listed at all.

    Columns: id, name, truth_value, live_value.
    """
    snaps, ranked = prepared or prepare_live_lookup(config, n_chunks)
    located = attach_snapshot(records.select(id_col, time_col, arrival_col), time_col, snaps, n_chunks)
    versions = F.col("versions")
    if unseen_only:
        versions = F.map_filter(versions, lambda name, v: v["received_at"] > F.col(arrival_col))
    pairs = located.select(
        id_col, arrival_col, F.explode(versions).alias("name", "_t")
    ).select(
        id_col,
        F.col(arrival_col).alias("_arrival"),
        "name",
        F.col("_t.value").alias("truth_value"),
        F.col("_t.update_id").alias("_cand"),
        F.col("_t.received_at").alias("_cand_received"),
    )
    # Pairs feed the resolved part and the lookup; write them once.
    pairs = materialize(pairs)
    visible = F.col("_cand_received") <= F.col("_arrival")
    resolved = pairs.where(visible).select(
        id_col, "name", "truth_value", F.col("truth_value").alias("live_value")
    )
    places = ranked.select("name", F.col("update_id").alias("_cand"), (F.col("position") - 1).alias("position"))
    pending = pairs.where(~visible).join(places, ["name", "_cand"]).drop("_cand", "_cand_received")
    values = ranked.select("name", "position", F.col("value").alias("live_value"))
    live = latest_received(pending, ranked, "_arrival").join(values, ["name", "position"], "left")
    return resolved.unionByName(live.select(id_col, "name", "truth_value", "live_value"))
