"""Identify the likely root cause of multi-service incidents.

Failures propagate to dependent services, so the root cause is usually the service that failed
first. Ten-minute buckets are too coarse to establish that order, and a service's first error may
be noise, so each service's onset is estimated as a change point in its error rate.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import (
    HOUR,
    bucket_number,
    bucket_start_time,
    seconds_between,
)
from logtally.functions.numeric import all_not_null
from logtally.functions.requests import is_server_error
from logtally.operators.incidents import (
    BUCKET_SECONDS,
    error_counts,
    find_failure_episodes,
)
from logtally.rules import FailureRule
from logtally.scale.joins import LookupTable, null_safe_join
from logtally.schema import SERVICE
from logtally.sources.scratch import materialize, materialize_with_metrics

_ONSET_STEP_SECONDS = 5
_BUCKETS_PER_DAY = 24 * HOUR // BUCKET_SECONDS

# A repeat failure within this interval belongs to the same outage and is not a new onset.
_RELAPSE_SECONDS = HOUR // 2

# Time constant for the exponential decay of a service's score with its lag from the incident onset.
_PROPAGATION_SECONDS = 120.0

# A service with less than this fraction of the highest error count may be failing coincidentally.
_MINOR_SHARE = 0.1

# An outage is significant if its probability at the baseline error rate is below one in a million.
_STRONG_LOG_LIKELIHOOD_RATIO = math.log(1e6)

# Use a prior of one error in this many requests so that new services also have a baseline rate.
_PRIOR_REQUESTS = 20

# A non-significant outage joins an incident if it starts within this interval of the incident's onsets.
_ONSET_PROXIMITY_SECONDS = 2 * _PROPAGATION_SECONDS

# Failures chained across more bucket boundaries than this are not treated as a single cascade.
_STREAM_EDGES = 2 * HOUR // BUCKET_SECONDS

_INCIDENT_KEYS = ("incident_start", "incident_end")


def rank_root_cause_candidates(
    logs: DataFrame, rule: FailureRule = FailureRule()
) -> DataFrame:
    """Return one row per multi-service incident and service, ranked by root cause score.

    An incident is a cluster of significant onsets that are close in time. An onset is significant
    if its error rate is high enough relative to the service's baseline, regardless of fleet size,
    or if it falls in a surge: a bucket in which more services *start* failing than usual. Other
    onsets can join a nearby incident but cannot start or extend one. This prevents a constantly
    failing service or a large fleet's background failures from merging separate incidents.

    ``lag_seconds`` is the service's ``onset`` relative to that of the incident's first major service.
    ``cause_score`` sums to 1 within an incident; it is a heuristic weight, not a probability.
    """
    outages = _with_log_likelihood_ratio(
        logs, _merge_episodes_into_outages(find_failure_episodes(logs, rule))
    )
    candidates = _find_incident_services(
        materialize(_with_onset_times(logs, outages, rule))
    )

    incident_window = Window.partitionBy("incident_start")
    # Non-significant outages are ranked, but cannot set the incident onset if another outage
    # meets the log-likelihood ratio threshold.
    can_set_onset = F.col("stands_out") | (
        F.max("strength").over(incident_window) < _STRONG_LOG_LIKELIHOOD_RATIO
    )
    candidates = candidates.withColumns(
        {
            "incident_end": F.max("spell_end").over(incident_window),
            "may_lead": can_set_onset,
        }
    )
    max_errors = F.max(F.when(F.col("may_lead"), F.col("server_errors"))).over(
        incident_window
    )
    relative_size = F.col("server_errors") / (max_errors * _MINOR_SHARE)
    is_major = F.col("may_lead") & (F.col("size") >= 1.0)
    first_major_onset = F.min(F.when(is_major, F.col("onset"))).over(incident_window)
    raw_score = F.least("size", F.lit(1.0)) * F.exp(
        -F.abs("lag_seconds") / _PROPAGATION_SECONDS
    )
    rank_window = incident_window.orderBy(
        F.desc("suspicion"), "onset", F.asc_nulls_last(SERVICE)
    )
    return (
        candidates.withColumns(
            {"services": F.count("*").over(incident_window), "size": relative_size}
        )
        .filter(F.col("services") > 1)
        .withColumn("lag_seconds", seconds_between(first_major_onset, "onset"))
        .withColumn("suspicion", raw_score)
        .select(
            *_INCIDENT_KEYS,
            "services",
            F.row_number().over(rank_window).alias("cause_rank"),
            SERVICE,
            "onset",
            "lag_seconds",
            "server_errors",
            "wasted_cost_usd",
            (F.col("suspicion") / F.sum("suspicion").over(incident_window)).alias(
                "cause_score"
            ),
        )
    )


def _find_incident_services(outages: DataFrame) -> DataFrame:
    """Return one row per incident and service, with the service's earliest onset in that incident."""
    onset_counts, metrics = materialize_with_metrics(
        outages.groupBy("bucket").count(),
        first=F.min("bucket"),
        last=F.max("bucket"),
        # Safe to collect: at most 144 values per day, regardless of traffic volume.
        counts=F.collect_list("count"),
    )
    surge_flags = onset_counts.select(
        "bucket",
        (F.col("count") > _compute_onset_noise_threshold(**metrics)).alias("surge"),
    )
    outages = LookupTable(surge_flags, ["bucket"]).join(outages)
    outages = outages.withColumn(
        "stands_out",
        (F.col("strength") >= _STRONG_LOG_LIKELIHOOD_RATIO) | F.col("surge"),
    )

    # An onset can fall in the bucket before its outage, so outages with close onsets can be two buckets apart.
    nearby_buckets = F.explode(F.sequence(F.col("core") - 2, F.col("core") + 2))
    incident_buckets = _assign_buckets_to_incidents(
        outages.filter("stands_out")
    ).withColumn("bucket", nearby_buckets)
    distance = F.greatest(
        seconds_between("onset", "first_onset"),
        seconds_between("last_onset", "onset"),
        F.lit(0.0),
    )
    is_core_bucket = F.col("bucket") == F.col("core")
    distance_window = Window.partitionBy(SERVICE, "bucket").orderBy(distance, "core")
    return (
        LookupTable(incident_buckets, ["bucket"])
        .join(outages, "inner")
        .filter(
            F.when(F.col("stands_out"), is_core_bucket).otherwise(
                distance <= _ONSET_PROXIMITY_SECONDS
            )
        )
        .withColumn("choice", F.row_number().over(distance_window))
        .filter(F.col("choice") == 1)
        .groupBy("incident_start", SERVICE)
        .agg(
            F.min("onset").alias("onset"),
            *(
                F.max(name).alias(name)
                for name in ("spell_end", "strength", "stands_out")
            ),
            *(F.sum(name).alias(name) for name in ("server_errors", "wasted_cost_usd")),
        )
    )


def _assign_buckets_to_incidents(outages: DataFrame) -> DataFrame:
    """Return each outage start bucket (``core``) with its onset range and incident.

    A bucket continues an incident if its first onset is within one bucket length of the previous
    onset, or if it continues a surge. Long chains of onsets are split at the weaker half of their links.
    """
    buckets = outages.groupBy(F.col("bucket").alias("core")).agg(
        F.min("onset").alias("first_onset"),
        F.max("onset").alias("last_onset"),
        *(F.max(name).alias(name) for name in ("strength", "surge")),
    )
    bucket_window = Window.partitionBy(F.lit(0)).orderBy("core")
    previous = {name: F.lag(name).over(bucket_window) for name in buckets.columns}
    is_linked = seconds_between(previous["last_onset"], "first_onset") <= BUCKET_SECONDS
    link_strength = F.when(is_linked, F.least(previous["strength"], "strength"))
    nearby_link_strengths = F.collect_list("tie").over(
        bucket_window.rangeBetween(-_STREAM_EDGES, _STREAM_EDGES)
    )
    link_rank = F.size(
        F.filter("ties_around", lambda strength: strength >= F.col("tie"))
    )
    is_strong_link = F.col("tie").isNotNull() & (link_rank <= _STREAM_EDGES)
    continues_surge = (
        F.col("surge") & previous["surge"] & (F.col("core") == previous["core"] + 1)
    )
    new_incident_start = F.when(is_strong_link | continues_surge, None).otherwise(
        bucket_start_time("core", BUCKET_SECONDS)
    )
    return (
        buckets.withColumn("tie", link_strength)
        .withColumn("ties_around", nearby_link_strengths)
        .withColumn("start", new_incident_start)
        .withColumn("incident_start", F.max("start").over(bucket_window))
        .select("core", "first_onset", "last_onset", "incident_start")
    )


def _merge_episodes_into_outages(episodes: DataFrame) -> DataFrame:
    """Sessionize each service's failure episodes into outages, keyed by their start ``bucket``."""
    episode_window = Window.partitionBy(SERVICE).orderBy("episode_start")
    gap_seconds = seconds_between(
        F.lag("episode_end").over(episode_window), "episode_start"
    )
    return (
        episodes.withColumn(
            "is_new", F.coalesce(gap_seconds > _RELAPSE_SECONDS, F.lit(True))
        )
        .withColumn("spell", F.count_if("is_new").over(episode_window))
        .groupBy(SERVICE, "spell")
        .agg(
            bucket_number(F.min("episode_start"), BUCKET_SECONDS).alias("bucket"),
            F.max("episode_end").alias("spell_end"),
            F.sum("requests").alias("requests"),
            F.sum("server_errors").alias("server_errors"),
            F.sum("wasted_cost_usd").alias("wasted_cost_usd"),
        )
    )


def _with_log_likelihood_ratio(logs: DataFrame, outages: DataFrame) -> DataFrame:
    """Add ``strength``, the log-likelihood ratio of an outage's error rate against the baseline.

    The baseline is the service's error rate across all of its non-failing buckets.
    """
    totals = (
        logs.filter(all_not_null("event_time")).groupBy(SERVICE).agg(*error_counts())
    )
    totals = totals.toDF(SERVICE, "all_requests", "all_errors")
    service_window = Window.partitionBy(SERVICE)
    baseline_errors = F.col("all_errors") - F.sum("server_errors").over(service_window)
    baseline_requests = F.col("all_requests") - F.sum("requests").over(service_window)

    errors = F.col("server_errors")
    requests = F.col("requests")
    baseline_rate = F.col("usual")
    rate = errors / requests
    success_term = F.when(
        rate < 1, (requests - errors) * F.log((1 - rate) / (1 - baseline_rate))
    ).otherwise(0)
    log_likelihood_ratio = F.when(
        rate > baseline_rate, errors * F.log(rate / baseline_rate) + success_term
    ).otherwise(0)
    return (
        null_safe_join(outages, totals, [SERVICE])
        .withColumn(
            "usual", (baseline_errors + 1) / (baseline_requests + _PRIOR_REQUESTS)
        )
        .select(*outages.columns, log_likelihood_ratio.alias("strength"))
    )


def _compute_onset_noise_threshold(
    first: int | None, last: int | None, counts: list[int]
) -> float:
    """Return the median onset count per bucket plus three Poisson standard deviations.

    In a small fleet most buckets have no onsets, so the threshold is 0. Ranges shorter than a day
    are padded to a full day with empty buckets.
    """
    num_buckets = max((last or 0) - (first or 0) + 1, _BUCKETS_PER_DAY)
    median = (
        sorted(counts, reverse=True)[num_buckets // 2]
        if len(counts) > num_buckets // 2
        else 0
    )
    return median + 3 * math.sqrt(median)


def _with_onset_times(
    logs: DataFrame, outages: DataFrame, rule: FailureRule
) -> DataFrame:
    """Estimate each outage's onset by searching its first failing bucket and the preceding one.

    The onset is the error timestamp that maximizes the excess errors from that point onward, where
    the excess is the error count minus ``rule.min_share`` times the request count.
    """
    search_buckets = F.explode(F.array(F.col("bucket") - 1, "bucket"))
    requests = logs.withColumn("searched", bucket_number("event_time", BUCKET_SECONDS))
    requests = requests.select(SERVICE, "event_time", "http_status", "searched")
    step_metrics = (
        LookupTable(
            outages.withColumn("searched", search_buckets), [SERVICE, "searched"]
        )
        .join(requests, "inner")
        .groupBy(
            *outages.columns,
            bucket_number("event_time", _ONSET_STEP_SECONDS).alias("step"),
        )
        .agg(
            (F.count_if(is_server_error()) - F.count("*") * rule.min_share).alias(
                "excess"
            ),
            F.min(F.when(is_server_error(), F.col("event_time"))).alias("onset"),
        )
    )
    backward_window = Window.partitionBy(SERVICE, "bucket").orderBy(F.desc("step"))
    return (
        step_metrics.withColumn("surplus", F.sum("excess").over(backward_window))
        .filter(F.col("onset").isNotNull())
        .groupBy(*outages.columns)
        .agg(F.max(F.struct("surplus", "onset"))["onset"].alias("onset"))
    )
