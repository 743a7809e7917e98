"""A learnt probability that a purchase follows an abandoned cart, beside the fixed score.

Each cart is described by its own window and by what its user did until the window's end.
The past week is held out, so that the model can be judged on carts it has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import DEFAULT_RULES, DEFAULT_WINDOW, PURCHASE, ScoreRules, WindowSpec
from cartlens.functions.scoring import propensity_score
from cartlens.operators.lineage import cut_lineage
from cartlens.operators.windows import GROUP_KEYS, is_abandoned, window_features

DAY = 86_400


@dataclass(frozen=True)
class LearningSpec:
    """How long a purchase may take, how much is held out, and how strongly weights are held down."""

    purchase_within_hours: int = 24
    held_out_days: int = 7
    penalty: float = 0.01
    #: Probabilities keep this distance from 0 and 1.
    margin: float = 1e-4


def user_history(features: DataFrame) -> DataFrame:
    """Per user and window: what the user did up to its end, and the next purchase after it.

    A user brings one row per window at most, however many events and sessions these have.
    """
    per_window = features.groupBy("user_id", "window_start").agg(
        *[F.sum(f"{kind}_count").alias(kind) for kind in ("cart", "view", "purchase")],
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    )
    at = F.unix_seconds("window_start")
    by_time = Window.partitionBy("user_id").orderBy(at)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_day = by_time.rangeBetween(-DAY, Window.currentRow)
    return per_window.select(
        "user_id",
        "window_start",
        F.min("first_purchase").over(by_time.rowsBetween(1, Window.unboundedFollowing)).alias("next_purchase"),
        F.max("last_purchase").over(so_far).alias("bought_before"),
        *[F.sum(kind).over(so_far).alias(f"{kind}s_so_far") for kind in ("cart", "view", "purchase")],
        *[F.sum(kind).over(last_day).alias(f"{kind}s_in_a_day") for kind in ("cart", "view", "purchase")],
    )


def described_carts(
    events: DataFrame,
    *,
    rules: ScoreRules = DEFAULT_RULES,
    window: WindowSpec = DEFAULT_WINDOW,
    spec: LearningSpec = LearningSpec(),
) -> DataFrame:
    """Abandoned carts of named users with ``signals``, and ``bought`` where it is known by now."""
    bought_at = F.when(F.col("event_type") == F.lit(PURCHASE), F.col("event_ts"))
    more = {"first_purchase": F.min(bought_at), "last_purchase": F.max(bought_at)}
    # Written once: the history, the carts and the latest time all come from it.
    last_event = {"last_event": F.max("event_ts")}
    features = cut_lineage(window_features(events, window=window, more=more | last_event))
    latest = features.agg(F.max("last_event")).scalar()
    named = features.where(F.col("user_id") != F.lit(""))
    carts = named.where(is_abandoned()).join(user_history(named), ["user_id", "window_start"])
    limit = F.col("window_end") + F.expr(f"INTERVAL {spec.purchase_within_hours} HOURS")
    split = latest - F.expr(f"INTERVAL {spec.held_out_days} DAYS")
    since = (F.unix_seconds("window_end") - F.unix_seconds("bought_before")) / DAY
    counted = [
        "cart_count", "view_count", "total_cart_value", "carts_so_far", "views_so_far", "purchases_so_far",
        "carts_in_a_day", "views_in_a_day", "purchases_in_a_day",
    ]
    signals: list[Column] = [F.log1p(F.greatest(F.coalesce(c, F.lit(0)).cast("double"), F.lit(0.0))) for c in counted]
    signals += [
        F.coalesce(F.exp(-since), F.lit(0.0)),
        (F.col("purchases_so_far") + 1) / (F.col("carts_so_far") + 2),
    ]
    return carts.select(
        "window_start",
        *GROUP_KEYS,
        propensity_score("total_cart_value", "cart_count", "view_count", rules).alias("propensity_score"),
        (F.col("window_end") >= split).alias("held_out"),
        F.when(limit <= latest, F.coalesce(F.col("next_purchase") < limit, F.lit(False))).alias("bought"),
        (limit <= split).alias("learnt_from"),
        F.array(*signals).alias("signals"),
    )


def learned_propensity(carts: DataFrame, spec: LearningSpec = LearningSpec()) -> DataFrame:
    """``described_carts`` with the ``purchase_probability`` learnt from those marked for it.

    Without both bought and unbought carts to learn from, every cart gets their smoothed share.
    """
    rows = cut_lineage(carts)
    known = rows.where("learnt_from")
    bought, count = known.agg(F.count_if("bought"), F.count(F.lit(1))).first()
    if 0 < bought < count:
        names = [f"signal_{i}" for i in range(len(rows.select("signals").first()[0]))]
        assembler = VectorAssembler(inputCols=names, outputCol="features")

        def vectors(some: DataFrame) -> DataFrame:
            return assembler.transform(some.select("*", *[F.col("signals")[i].alias(n) for i, n in enumerate(names)]))

        learner = LogisticRegression(regParam=spec.penalty, labelCol="label")
        model = learner.fit(vectors(known.withColumn("label", F.col("bought").cast("double"))))
        rows = model.transform(vectors(rows))
        chance = vector_to_array("probability")[1]
    else:
        chance = F.lit((bought + 1) / (count + 2))
    held = F.least(F.greatest(chance, F.lit(spec.margin)), F.lit(1 - spec.margin))
    return rows.select(
        "window_start", *GROUP_KEYS, "propensity_score", "held_out", "bought", held.alias("purchase_probability")
    )
