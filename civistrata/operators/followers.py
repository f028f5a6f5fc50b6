"""Match each start event to the first subsequent end event, in id order, within a time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    sequence,
    struct,
    when,
)

from civistrata.functions.times import time_bucket_start
from civistrata.operators.joins import broadcast_if_small
from civistrata.operators.running import min_before, build_ordered_groups

BUCKET_JOIN_KEYS = ["key", "slot"]
SKEW_THRESHOLD = 64


def find_first_following_events(
    starts: DataFrame, ends: DataFrame, span: int, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return the ``id`` and ``end_time`` of each start event that has a matching end event.

    Both inputs have a ``key``, an integer ``id`` and an integer ``time``. The match is the end event with the smallest
    id among those with the same key, a greater id, and a time in ``[time, time + span]``. Ids need not be in time
    order.

    End events are bucketed by key and time, and each start event probes two buckets. Buckets with at most ``crowd``
    end events are matched pairwise; larger ones use a sort-based search. Both strategies give the same result.
    """
    bucket = time_bucket_start(col("time"), span)
    ends = ends.withColumn("slot", bucket)
    probes = starts.withColumn("slot", explode(array(bucket, bucket + span)))
    hot_keys = broadcast_if_small(
        ends.groupBy(*BUCKET_JOIN_KEYS)
        .agg(
            count("*").alias("size"),
            (F.min("id") - 1).alias("base_id"),
            F.max("id").alias("last_id"),
        )
        .filter(col("size") > crowd)
    )
    if hot_keys.isEmpty():
        candidates = _match_pairwise(probes, ends, span)
    else:
        pairwise_matches = _match_pairwise(
            probes.join(hot_keys, BUCKET_JOIN_KEYS, "left_anti"),
            ends.join(hot_keys, BUCKET_JOIN_KEYS, "left_anti"),
            span,
        )
        candidates = pairwise_matches.union(
            _match_sorted(
                probes.join(hot_keys, BUCKET_JOIN_KEYS),
                ends.join(hot_keys, BUCKET_JOIN_KEYS),
                span,
            )
        )
    return candidates.groupBy("id").agg(F.min("end")["time"].alias("end_time"))


def _match_pairwise(probes: DataFrame, ends: DataFrame, span: int) -> DataFrame:
    is_match = (col("end.id") > col("id")) & (col("end.time") - col("time")).between(
        0, span
    )
    return (
        probes.join(
            ends.select(*BUCKET_JOIN_KEYS, struct("id", "time").alias("end")),
            BUCKET_JOIN_KEYS,
        )
        .filter(is_match)
        .select("id", "end")
    )


def _match_sorted(probes: DataFrame, ends: DataFrame, span: int) -> DataFrame:
    """Find candidate matches in skewed buckets using O(n log n) rows instead of all pairs.

    Only the lower time bound needs checking in a start event's own bucket, and only the upper bound in the next. Both
    reduce to ``end.reach >= start.reach``, which is evaluated with a running minimum ordered by ``reach``. An end id
    exceeds a start id if it has a 1 at the most significant bit where they differ. So for each bit, start events with
    a 0 are grouped with end events that have a 1 and the same higher bits.
    """
    in_next_bucket = col("slot") > col("time")
    start_events = probes.filter("id < last_id").withColumns(
        {"is_end": lit(False), "next_slot": in_next_bucket}
    )
    end_events = ends.withColumn("is_end", lit(True)).withColumn(
        "next_slot", explode(lit([False, True]))
    )
    deadline = col("time") + when(col("is_end"), 0).otherwise(span)
    events = (
        start_events.unionByName(end_events)
        .withColumn("reach", when(col("next_slot"), -deadline).otherwise(col("time")))
        .withColumn("offset", greatest("id", "base_id") - col("base_id"))
        .withColumn(
            "bit",
            explode(
                sequence(lit(0), length(F.bin(col("last_id") - col("base_id"))) - 1)
            ),
        )
        .filter("getbit(offset, bit) = int(is_end)")
        .selectExpr(
            *BUCKET_JOIN_KEYS,
            "next_slot",
            "bit",
            "shiftright(offset, bit + 1) AS above",
            "reach",
            "is_end",
            "id",
            "time"
        )
    )
    groups = build_ordered_groups(
        events,
        [*BUCKET_JOIN_KEYS, "next_slot", "bit", "above"],
        [desc("reach"), desc("is_end"), "id"],
    )
    matches = groups.with_preceding(
        end=min_before(when(col("is_end"), struct("id", "time")))
    ).rows
    return matches.filter(~col("is_end") & col("end").isNotNull()).select("id", "end")
