"""Classify clients as bots or humans by browsing behaviour, trained on analyst labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import shop
from footfall.functions.times import MICROS_PER_SECOND, utc_hour, utc_midnight
from footfall.functions.urls import extract_section
from footfall.models.linear import fit_classifier
from footfall.operators.measures import is_multi_hit
from footfall.runtime import checkpoint


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label for each client. Ties resolve to ``is_bot`` true."""
    return (
        labels.filter(F.col("is_bot").isNotNull())
        .groupBy("client")
        .agg(F.max(F.struct("reviewed_at", "is_bot")).alias("latest"))
        .select("client", "latest.*")
    )


def build_behaviour_features(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build non-null request and timing features per client. None is derived from its address."""
    requests = hits.withColumn("section", extract_section("uri"))
    flags = {
        f"share_of_{name or 'home'}": F.col("section") == name for name in shop.SECTIONS
    }
    flags["share_with_token"] = shop.extract_visitor_token("uri").isNotNull()
    flags["share_from_campaign"] = shop.extract_campaign_source("uri").isNotNull()
    flags["share_at_night"] = utc_hour("ts") < 6
    # The square root separates small fractions from zero, which is the key signal for bots.
    request_features = requests.groupBy("client").agg(
        *(
            F.sqrt(F.count_if(flag) / F.count("*")).alias(name)
            for name, flag in flags.items()
        )
    )

    duration_s = F.col("duration_us") / MICROS_PER_SECOND
    log_gap = F.log1p(F.try_divide(duration_s, F.col("hit_count") - 1))
    session_features = sessions.groupBy("client").agg(
        F.log(F.count("*")).alias("log_sessions"),
        F.avg(F.log("hit_count")).alias("log_size"),
        F.stddev_pop(F.log("hit_count")).alias("size_spread"),
        F.avg(F.log1p(duration_s)).alias("log_duration"),
        F.avg(log_gap).alias("log_pause"),
        F.stddev_pop(log_gap).alias("pause_spread"),
        (F.count_if(~is_multi_hit()) / F.count("*")).alias("bounce_rate"),
    )
    return request_features.join(session_features, "client").fillna(0.0)


def score_clients(
    hits: DataFrame, sessions: DataFrame, labels: DataFrame, test_from: dt.date
) -> DataFrame:
    """Return each client's ``bot_score`` from 0 to 1, with its label and ``label_set``.

    Labels reviewed before ``test_from`` are ``train``. Later ones are ``test`` and are held out
    for evaluation. Clients without a label are ``unlabelled``.
    """
    features = build_behaviour_features(hits, sessions)
    label_set = (
        F.when(F.col("is_bot").isNull(), "unlabelled")
        .when(F.col("reviewed_at") < utc_midnight(test_from), "train")
        .otherwise("test")
    )
    clients = features.join(get_latest_labels(labels), "client", "left")
    clients = checkpoint(clients.withColumn("label_set", label_set))
    training = clients.filter(F.col("label_set") == "train")
    score = fit_classifier(training, features.drop("client").columns, F.col("is_bot"))
    return clients.select("client", "label_set", "is_bot", score.alias("bot_score"))


def filter_human_clients(scores: DataFrame, max_score: float = 0.5) -> DataFrame:
    """Keep human clients, using the label if present and falling back to the score."""
    return scores.filter(~F.coalesce("is_bot", F.col("bot_score") > max_score))
