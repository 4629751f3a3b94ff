"""Customer and demand models trained with Spark MLlib.

Features are built with DataFrame aggregates over the current orders;
training and scoring run on MLlib's distributed estimators. Each model has a
quality function (ROC AUC, mean absolute percentage error, within-cluster
squared distance) computed with Spark as well.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, NGram, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omakase.functions import parse_flag, parse_iso_date
from omakase.functions.text import squeeze_spaces
from omakase.operators.versions import current_orders
from omakase.plans.menu import item_pair_affinity
from omakase.session import checkpoint_dir

# --- customer clusters ---------------------------------------------------------

_FEATURES = ["recency_z", "frequency_z", "monetary_z"]


def customer_features(meal_orders: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Standardised recency, log frequency and log spend of every customer with a dated order."""
    cur = current_orders(meal_orders).filter(F.col("customer_id").isNotNull())
    per = (
        cur.groupBy("customer_id")
        .agg(
            F.max("date_").alias("_last"),
            F.count(F.lit(1)).alias("_orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("_spend"),
        )
        .filter(F.col("_last").isNotNull())
        .select(
            "customer_id",
            F.datediff(F.lit(as_of).cast("date"), F.col("_last")).cast("double").alias("r"),
            F.log1p(F.col("_orders").cast("double")).alias("f"),
            F.log1p(F.greatest(F.col("_spend").cast("double"), F.lit(0.0))).alias("m"),
        )
    )
    # One pass for all six moments; the result is a single row.
    stats = per.agg(*[F.avg(c).alias(f"mu_{c}") for c in "rfm"], *[F.stddev_pop(c).alias(f"sd_{c}") for c in "rfm"]).first()
    out = per
    for c, name in zip("rfm", _FEATURES):
        mu, sd = stats[f"mu_{c}"], stats[f"sd_{c}"]
        out = out.withColumn(name, F.when(F.lit(sd or 0.0) > 0, (F.col(c) - F.lit(mu)) / F.lit(sd)).otherwise(F.lit(0.0)))
    return out.select("customer_id", *_FEATURES)


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest center (squared Euclidean), ties to the lower index."""
    dists = [
        sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(_FEATURES)) for c in centers
    ]
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def customer_kmeans_clusters(
    meal_orders: DataFrame, k: int = 5, runs: int = 10, as_of: str = "2024-12-31", max_refine: int = 1000
) -> DataFrame:
    """Cluster customers into ``k`` groups on standardised recency, frequency and spend.

    MLlib k-means is trained with ``runs`` seeds and the lowest-cost model is
    kept; Lloyd steps then continue until every customer sits in the cluster
    whose mean is nearest, so the assignment and the cluster means agree. Raises
    if that takes more than ``max_refine`` steps.
    The feature table is checkpointed once, since it is read by every run.
    """
    checkpoint_dir(meal_orders.sparkSession)
    feats = customer_features(meal_orders, as_of).checkpoint(eager=True)
    vec = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(feats).select("features").cache()
    best = None
    for seed in range(runs):
        model = KMeans(k=k, seed=seed, maxIter=40, tol=1e-6, featuresCol="features").fit(vec)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(c) for c in model.clusterCenters()])
    vec.unpersist()
    centers = best[1]
    for _ in range(max_refine):
        assigned = feats.withColumn("cluster", _nearest(centers))
        means = {r.cluster: [r[f] for f in _FEATURES] for r in assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in _FEATURES]).collect()}
        new = [means.get(j, centers[j]) for j in range(k)]
        if all(abs(a - b) <= 1e-12 for c0, c1 in zip(centers, new) for a, b in zip(c0, c1)):
            break
        centers = new
    else:
        raise RuntimeError(f"clusters did not settle in {max_refine} steps")
    return feats.withColumn("cluster", _nearest(centers))


def within_cluster_cost(clusters: DataFrame) -> float:
    """Total squared distance of customers to their cluster's mean."""
    means = clusters.groupBy("cluster").agg(*[F.avg(f).alias(f"_c_{f}") for f in _FEATURES])
    joined = clusters.join(means, "cluster")
    return joined.agg(F.sum(sum((F.col(f) - F.col(f"_c_{f}")) ** 2 for f in _FEATURES))).first()[0]


# --- churn propensity ----------------------------------------------------------


def churn_features(meal_orders: DataFrame, diners: DataFrame, cutoff: str, horizon_days: int = 90) -> DataFrame:
    """Features from orders on or before ``cutoff`` plus account attributes, and the churn label.

    Eligible customers have a dated order on or before the cutoff; the label is
    1 when they have no order in the ``horizon_days`` after it. Order features
    are one aggregate per customer: recency, tenure, counts over several
    trailing windows and exponentially decayed counts (half-lives of one, two
    and four years), which rank customers by their recent ordering rate.
    """
    c = F.lit(cutoff).cast("date")
    cur = current_orders(meal_orders).filter(F.col("customer_id").isNotNull() & F.col("date_").isNotNull())
    past = cur.filter(F.col("date_") <= c)
    age = F.datediff(c, F.col("date_")).cast("double")
    feats = past.groupBy("customer_id").agg(
        F.min(age).alias("recency"),
        F.max(age).alias("tenure"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("log_orders"),
        F.log1p(F.greatest(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double"), F.lit(0.0))).alias("log_spend"),
        F.count(F.when(F.col("date_") > F.date_sub(c, 90), 1)).cast("double").alias("orders_90d"),
        F.count(F.when(F.col("date_") > F.date_sub(c, 365), 1)).cast("double").alias("orders_365d"),
        *[F.log1p(F.sum(F.exp(-age / F.lit(float(days))))).alias(f"decayed_{days}") for days in (365, 730, 1460)],
        F.coalesce(F.avg(F.col("rating").cast("double")), F.lit(0.0)).alias("avg_rating"),
        F.count("rating").cast("double").alias("rated"),
    )
    future = (
        cur.filter((F.col("date_") > c) & (F.col("date_") <= F.date_add(c, horizon_days)))
        .select("customer_id")
        .distinct()
        .withColumn("_back", F.lit(1))
    )
    joined = parse_iso_date(F.col("joined_date"))
    people = diners.select(
        "customer_id",
        F.coalesce(F.col("segment"), F.lit("unknown")).alias("segment"),
        F.coalesce(parse_flag(F.col("is_local")).cast("double"), F.lit(0.5)).alias("is_local"),
        F.coalesce(parse_flag(F.col("drinks_alcohol")).cast("double"), F.lit(0.5)).alias("drinks_alcohol"),
        F.when(joined <= c, F.log1p(F.datediff(c, joined).cast("double"))).alias("log_account_age"),
    )
    out = (
        feats.join(future, "customer_id", "left")
        .join(people, "customer_id", "left")
        .withColumn("label", F.when(F.col("_back").isNull(), 1.0).otherwise(0.0))
        .drop("_back")
    )
    # Accounts with no usable join date count from their first order.
    return out.withColumn("account_known", F.col("log_account_age").isNotNull().cast("double")).withColumn(
        "log_account_age", F.coalesce(F.col("log_account_age"), F.log1p(F.col("tenure")))
    ).fillna({"segment": "unknown", "is_local": 0.5, "drinks_alcohol": 0.5})


_CHURN_NUMERIC = [
    "recency", "tenure", "log_orders", "log_spend", "orders_90d", "orders_365d", "decayed_365", "decayed_730",
    "decayed_1460", "avg_rating", "rated", "is_local", "drinks_alcohol", "log_account_age", "account_known",
]


def churn_propensity_model(
    meal_orders: DataFrame,
    diners: DataFrame,
    fit_cutoff: str = "2024-03-31",
    score_cutoff: str = "2024-06-30",
    horizon_days: int = 90,
) -> DataFrame:
    """Probability that each customer eligible at ``score_cutoff`` orders nothing in the next 90 days.

    The model (logistic regression) is fit only on features and labels at
    ``fit_cutoff``; scoring uses features at ``score_cutoff``. The output keeps
    the label at the scoring cutoff as ``label`` for evaluation.
    """
    train = churn_features(meal_orders, diners, fit_cutoff, horizon_days)
    score = churn_features(meal_orders, diners, score_cutoff, horizon_days)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="segment", outputCol="segment_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["segment_ix"], outputCols=["segment_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*_CHURN_NUMERIC, "segment_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("probability"), "label")


def roc_auc(scored: DataFrame, score_col: str = "probability", label_col: str = "label") -> float:
    """Area under the ROC curve of a score against a 0/1 label."""
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col).evaluate(
        scored.select(F.col(score_col).cast("double").alias(score_col), F.col(label_col).cast("double").alias(label_col))
    )


# --- review text classifier ----------------------------------------------------


def review_words(text: Column) -> Column:
    """A review's words in any script: lower-cased runs of letters, marks, digits and symbols such as emoji."""
    return F.filter(F.split(F.lower(text), r"[\p{Z}\p{P}\p{C}]+"), lambda x: x != "")


def review_rating_classifier(reviews: DataFrame, split_date: str = "2023-01-01", features: int = 1 << 14, l2: float = 1.0) -> DataFrame:
    """Probability that a review's rating is 4 or more, from its text.

    Each review becomes the set of its words, word pairs and three-character
    pieces; the pieces carry languages written without spaces, and forms of a
    word not seen before. Each set is hashed into ``features`` columns, so there
    is no vocabulary to cut. An L2-regularised logistic regression is fit on
    reviews dated before ``split_date`` and applied to every later eligible review.
    """
    words = review_words(F.col("review_text"))
    eligible = reviews.filter(
        F.col("rating").isNotNull() & (F.trim(F.coalesce(F.col("review_text"), F.lit(""))) != "")
    ).select(
        "order_id",
        "review_date",
        words.alias("words"),
        F.split(F.array_join(words, " "), "").alias("characters"),
        (F.col("rating") >= 4).cast("double").alias("label"),
    )
    before = F.col("review_date") < F.lit(split_date).cast("date")
    train = eligible.filter(before)
    test = eligible.filter(~before | F.col("review_date").isNull())
    sets = ["words", "pairs", "pieces"]
    pipeline = Pipeline(
        stages=[
            NGram(n=2, inputCol="words", outputCol="pairs"),
            NGram(n=3, inputCol="characters", outputCol="pieces"),
            *[HashingTF(inputCol=c, outputCol=f"hashed_{c}", numFeatures=features, binary=True) for c in sets],
            VectorAssembler(inputCols=[f"hashed_{c}" for c in sets], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=l2),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(test).select(
        "order_id", "review_date", vector_to_array("probability")[1].alias("probability"), "label"
    )


# --- daily revenue forecast ----------------------------------------------------


def _calendar_features(daily_pnl: DataFrame, lag_from: int, lag_to: int) -> DataFrame:
    """Calendar features and the log mean revenue of days ``lag_to`` to ``lag_from`` back.

    The daily sheet is one row per trading day whatever the scale, so the
    date-ordered window here stays small.
    """
    day_n = F.datediff(F.col("date"), F.lit("2000-01-01").cast("date"))
    w = Window.orderBy(day_n).rangeBetween(-lag_to, -lag_from)
    return daily_pnl.select(
        F.col("date").alias("business_date"),
        F.col("gross_revenue").cast("double").alias("actual"),
        F.dayofweek("date").cast("string").alias("weekday"),
        F.month("date").cast("string").alias("month"),
        F.coalesce(F.col("is_holiday"), F.lit(0)).cast("double").alias("holiday"),
        F.log(F.avg(F.col("gross_revenue").cast("double")).over(w)).alias("log_level"),
    )


def daily_revenue_forecast(
    daily_pnl: DataFrame, train_end: str = "2024-10-31", start: str = "2024-11-01", end: str = "2024-12-31"
) -> DataFrame:
    """Forecast daily gross revenue for ``start``..``end`` from rows up to ``train_end`` only.

    A log-linear model: weekday, month and holiday effects plus the log mean
    revenue of the window 61 to 180 days earlier, which for every forecast
    day lies wholly on or before ``train_end``. Rows after ``train_end`` are
    never read for fitting or for features.
    """
    horizon = (dt.date.fromisoformat(end) - dt.date.fromisoformat(train_end)).days
    known = daily_pnl.filter(F.col("date") <= F.lit(train_end).cast("date"))
    calendar = daily_pnl.filter((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end).cast("date")))
    # Features for forecast days come from known rows only: append the calendar rows with revenue hidden.
    hidden = calendar.withColumn("gross_revenue", F.lit(None).cast("decimal(18,2)"))
    feats = _calendar_features(known.unionByName(hidden), horizon, horizon + 120)
    train = feats.filter(F.col("actual").isNotNull() & F.col("log_level").isNotNull() & (F.col("actual") > 0)).withColumn(
        "log_actual", F.log("actual")
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["weekday", "month"], outputCols=["weekday_ix", "month_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["weekday_ix", "month_ix"], outputCols=["weekday_vec", "month_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["weekday_vec", "month_vec", "holiday", "log_level"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="log_actual", regParam=0.0),
        ]
    )
    model = pipeline.fit(train)
    future = feats.filter(F.col("actual").isNull())
    predicted = model.transform(future).select("business_date", F.exp("prediction").alias("forecast"))
    actuals = calendar.select(F.col("date").alias("business_date"), F.col("gross_revenue").cast("double").alias("actual"))
    return predicted.join(actuals, "business_date").orderBy("business_date")


def mean_absolute_percentage_error(forecast: DataFrame) -> float:
    """Mean of |forecast - actual| / |actual| over rows with a non-zero actual."""
    return forecast.filter(F.col("actual") != 0).agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual")) / F.abs(F.col("actual")))
    ).first()[0]


# --- item recommendations ------------------------------------------------------


def named_units(order_items: DataFrame, before: str | None = None) -> DataFrame:
    """Sold units with an order and an item, the item's name without its variants in case and spacing.

    Each spelling is put right once and looked up, since text is slow to change for every unit.
    """
    # The count is always positive; it keeps later filters on the name from being worked out for every unit.
    name = F.when(F.count(F.lit(1)) > 0, F.initcap(squeeze_spaces(F.col("item"))))
    names = order_items.groupBy("item").agg(name.alias("_name"))
    units = order_items.join(F.broadcast(names), "item").withColumn("item", F.col("_name")).drop("_name")
    units = units.filter(F.col("order_id").isNotNull() & F.col("item").isNotNull())
    return units if before is None else units.filter(F.col("date") < F.lit(before).cast("date"))


def purchase_strength(order_items: DataFrame, meal_orders: DataFrame, before: str | None = None) -> DataFrame:
    """Units each known customer bought of each item, from sold units joined to current orders.

    Units are first counted per (order, item), so the join to the orders
    carries one row per order line; ``before`` keeps only units dated
    earlier, for held-out checks.
    """
    lines = named_units(order_items, before).groupBy("order_id", "item").agg(F.count(F.lit(1)).alias("_units"))
    owners = current_orders(meal_orders).filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return lines.join(owners, "order_id").groupBy("customer_id", "item").agg(F.sum("_units").alias("units"))


def item_similarity(units: DataFrame) -> DataFrame:
    """Per item its number ``item_ix`` and ``similar``, its similarity to each item of the menu in order.

    Two items are as similar as the cosine of the sets of orders that hold
    them: the orders with both, over the geometric mean of the orders with
    either. This keeps popular items from being similar to everything.
    """
    checkpoint_dir(units.sparkSession)
    # The menu is small, so one window numbers it.
    menu = units.select("item").distinct().select("item", (F.row_number().over(Window.orderBy("item")) - 1).alias("item_ix")).checkpoint()
    n_items = menu.count()
    # support * lift = both^2 / (one * other)
    pairs = item_pair_affinity(units).select("item_a", "item_b", F.sqrt(F.col("support") * F.col("lift")).alias("cosine"))
    turned = [F.struct(F.col(a).alias("item_a"), F.col(b).alias("item_b"), "cosine") for a, b in (("item_a", "item_b"), ("item_b", "item_a"))]
    both_ways = pairs.select(F.inline(F.array(*turned))).union(menu.select("item", "item", F.lit(1.0)))
    other = menu.select(F.col("item").alias("item_b"), F.col("item_ix").alias("other_ix"))
    by_item = both_ways.join(other, "item_b").groupBy(F.col("item_a").alias("item")).agg(
        F.map_from_entries(F.collect_list(F.struct("other_ix", "cosine"))).alias("cosines")
    )
    every = F.sequence(F.lit(0), F.lit(max(n_items - 1, 0)))
    similar = F.transform(every, lambda i: F.coalesce(F.try_element_at("cosines", i), F.lit(0.0)))
    return by_item.join(menu, "item").select("item", "item_ix", similar.alias("similar"))


def mean_similarity(similar: list[list[float]]) -> Callable[[str, str], Column]:
    """A function of two array columns, item numbers and their weights: the weighted mean of these items' rows in ``similar``."""
    rows = np.array(similar, dtype=float)

    @F.pandas_udf("array<double>")
    def mean(items: pd.Series, weights: pd.Series) -> pd.Series:
        table = np.zeros((len(items), len(rows)))
        table[np.repeat(np.arange(len(items)), items.str.len()), np.concatenate(items.to_numpy())] = np.concatenate(weights.to_numpy())
        total = np.zeros_like(table)
        # Added item by item, so that a customer's scores don't depend on the others in the batch.
        for weight, row in zip(table.T, rows):
            total += weight[:, None] * row
        return pd.Series(list(total / table.sum(axis=1, keepdims=True)))

    return mean


def item_recommendations(order_items: DataFrame, meal_orders: DataFrame, top_k: int = 10, before: str | None = None) -> DataFrame:
    """Menu items for every customer, by how often they are bought together with the customer's own.

    An item's score is its mean similarity (``item_similarity``) to the items
    that the customer bought, each weighing ln(1 + units). An item is fully
    similar to itself, so favourites rank high; ``bought_before`` marks them.
    The best ``top_k`` items are ranked from 1, ties by name.

    Only item numbers and weights are shuffled. The similarities, one row per
    menu item, go to the tasks that hold a customer's whole list.
    """
    strength = purchase_strength(order_items, meal_orders, before)
    similarity = item_similarity(named_units(order_items, before)).checkpoint()  # One row per menu item, used three times.
    menu = F.broadcast(similarity.select("item", "item_ix"))
    mean = mean_similarity([r["similar"] for r in similarity.orderBy("item_ix").select("similar").collect()])
    weighted = strength.join(menu, "item").select("customer_id", F.struct("item_ix", F.log1p(F.col("units").cast("double")).alias("weight")).alias("own"))
    customers = weighted.groupBy("customer_id").agg(F.collect_list("own").alias("own"))
    scores = customers.select("customer_id", F.col("own.item_ix").alias("bought"), mean("own.item_ix", "own.weight").alias("scores"))
    ranked = F.transform("scores", lambda score, i: F.struct(score.alias("score"), (-i).alias("minus_ix")))
    best = scores.select("customer_id", "bought", F.posexplode(F.slice(F.sort_array(ranked, asc=False), 1, top_k)).alias("place", "found"))
    return best.withColumn("item_ix", -F.col("found.minus_ix")).join(menu, "item_ix").select(
        "customer_id",
        (F.col("place") + 1).cast("int").alias("rank"),
        "item",
        F.col("found.score").alias("score"),
        F.array_contains("bought", F.col("item_ix")).alias("bought_before"),
    )


def recommendation_hit_rate(recs: DataFrame, later: DataFrame) -> float:
    """Share of customers with a later purchase for whom one of their recommended items was later bought."""
    got = later.select("customer_id", "item").distinct()
    hits = recs.join(got, ["customer_id", "item"]).select("customer_id").distinct().withColumn("_hit", F.lit(1))
    users = got.select("customer_id").distinct().join(recs.select("customer_id").distinct(), "customer_id")
    return users.join(hits, "customer_id", "left").agg(F.avg(F.coalesce(F.col("_hit"), F.lit(0)))).first()[0]


# --- customer lifetime value ----------------------------------------------------

_LTV_NUMERIC = [
    "recency", "tenure", "log_orders", "log_spend", "orders_90d", "orders_365d", "decayed_365", "decayed_730",
    "decayed_1460", "log_spend_365d", "log_avg_order", "log_account_age", "is_local", "drinks_alcohol",
]


def ltv_features(meal_orders: DataFrame, diners: DataFrame, cutoff: str, horizon_days: int = 365) -> DataFrame:
    """The churn features plus recent spend, and ``target``: revenue in the ``horizon_days`` after ``cutoff``."""
    c = F.lit(cutoff).cast("date")
    base = churn_features(meal_orders, diners, cutoff, horizon_days)
    cur = current_orders(meal_orders).filter(F.col("customer_id").isNotNull() & F.col("date_").isNotNull())
    rev = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    spend = cur.filter(F.col("date_") <= F.date_add(c, horizon_days)).groupBy("customer_id").agg(
        F.log1p(F.greatest(F.sum(F.when((F.col("date_") <= c) & (F.col("date_") > F.date_sub(c, 365)), rev)), F.lit(0.0))).alias("log_spend_365d"),
        F.log1p(F.greatest(F.avg(F.when(F.col("date_") <= c, rev)), F.lit(0.0))).alias("log_avg_order"),
        F.coalesce(F.sum(F.when(F.col("date_") > c, rev)), F.lit(0.0)).alias("target"),
    )
    return base.join(spend, "customer_id", "left").fillna({"log_spend_365d": 0.0, "log_avg_order": 0.0, "target": 0.0})


def customer_ltv_prediction(
    meal_orders: DataFrame,
    diners: DataFrame,
    fit_cutoff: str = "2023-12-31",
    score_cutoff: str = "2024-12-31",
    horizon_days: int = 365,
) -> DataFrame:
    """Predicted revenue of each customer over the twelve months after ``score_cutoff``.

    Gradient-boosted trees learn, from history up to ``fit_cutoff``, the
    revenue of the following twelve months; the model then scores every
    customer with an order on or before ``score_cutoff``. ``actual_revenue``
    is the revenue observed after ``score_cutoff`` within the horizon, which
    is 0 for a horizon past the end of the log and serves to check the model
    when the cutoff is moved back.
    """
    train = ltv_features(meal_orders, diners, fit_cutoff, horizon_days)
    score = ltv_features(meal_orders, diners, score_cutoff, horizon_days)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="segment", outputCol="segment_ix", handleInvalid="keep"),
            VectorAssembler(inputCols=[*_LTV_NUMERIC, "segment_ix"], outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="target", maxIter=40, maxDepth=4, stepSize=0.1, seed=11),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(score).select(
        "customer_id",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_revenue"),
        F.col("target").alias("actual_revenue"),
    )


def mean_absolute_error(df: DataFrame, predicted: str, actual: str) -> float:
    return df.agg(F.avg(F.abs(F.col(predicted) - F.col(actual)))).first()[0]


# --- order rating imputation ---------------------------------------------------

# The review rating carries nearly all the signal; a few order attributes are
# kept so the trees can use them where they matter, with shallow trees to
# keep variance low.
_RATING_NUMERIC = ["review_rating", "reviewed", "review_count", "party_size", "wait_minutes", "log_revenue"]


def rating_features(meal_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Current dated orders with order attributes and the mean rating of the order's reviews.

    Reviews are collapsed to one row per order before the join.
    """
    cur = current_orders(meal_orders)
    per_order = reviews.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.avg(F.col("rating").cast("double")).alias("_rv"), F.count(F.lit(1)).alias("_rc")
    )
    rev = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    return cur.join(per_order, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("channel"), F.lit("unknown")).alias("channel"),
        F.coalesce(F.col("customer_segment"), F.lit("unknown")).alias("segment"),
        F.coalesce(F.col("party_size").cast("double"), F.lit(0.0)).alias("party_size"),
        F.coalesce(F.col("wait_minutes").cast("double"), F.lit(-1.0)).alias("wait_minutes"),
        F.col("order_hour").cast("double").alias("order_hour"),
        F.log1p(F.greatest(rev, F.lit(0.0))).alias("log_revenue"),
        (F.col("discount") > 0).cast("double").alias("discounted"),
        F.when(rev > 0, F.coalesce(F.col("tip"), F.lit(0)).cast("double") / rev).otherwise(F.lit(0.0)).alias("tip_rate"),
        (F.col("delivery_fee") > 0).cast("double").alias("delivered"),
        F.col("promo_code").isNotNull().cast("double").alias("promo"),
        F.coalesce(F.col("_rv"), F.lit(0.0)).alias("review_rating"),
        F.col("_rv").isNotNull().cast("double").alias("reviewed"),
        F.coalesce(F.col("_rc"), F.lit(0)).cast("double").alias("review_count"),
        F.col("rating").cast("double").alias("rating"),
    )


def order_rating_imputation(meal_orders: DataFrame, reviews: DataFrame, holdout_fraction: float = 0.0) -> DataFrame:
    """Estimated guest rating, in [1, 5], of every current order without one.

    Gradient-boosted trees regress the rating of rated orders on order
    attributes (channel, party size, wait, value) and the mean rating of
    the order's reviews, which carries most of the signal. With
    ``holdout_fraction`` above 0, that share of rated orders (chosen by a
    hash of order_id) is left out of fitting and scored too, with its known
    rating in ``rating``, for checking; otherwise only unrated orders are
    returned and ``rating`` is NULL.
    """
    feats = rating_features(meal_orders, reviews)
    held = (F.abs(F.xxhash64("order_id")) % 10000) < F.lit(int(holdout_fraction * 10000))
    # Ratings outside 1 to 5 are slips and teach nothing.
    valid = F.col("rating").between(1, 5)
    train = feats.filter(valid & ~held)
    target = feats.filter(F.col("rating").isNull() | (valid & held))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="channel", outputCol="channel_ix", handleInvalid="keep"),
            VectorAssembler(inputCols=[*_RATING_NUMERIC, "channel_ix"], outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="rating", maxIter=20, maxDepth=3, stepSize=0.1, seed=5),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(target).select(
        "order_id",
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("imputed_rating"),
        "rating",
    )
