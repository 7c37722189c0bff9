"""Models trained on map data: road classification and clustering of blocks by landscape type."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridburn.functions import geometry, tags
from gridburn.grid import BLOCK_KEY, cell_block_columns
from gridburn.operators.entities import IS_CLOSED, resolve_way_coordinates
from gridburn.operators.features import parse_weight_table
from gridburn.operators.joins import broadcast_if_small, salted_join
from gridburn.runtime import literal_rows, materialize

UNKNOWN_CLASS = "unknown"

# Additive smoothing: each feature gets this pseudocount, split across classes in proportion to their priors.
_PRIOR_PSEUDOCOUNT = 5
# Sums use fixed-point arithmetic at this scale so that they do not depend on row order.
_FIXED_POINT_SCALE = 2**38

_INIT_SAMPLE_BLOCKS = 1024
_INIT_RUNS = 8
_INIT_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.01


def classify_roads(
    ways: DataFrame, nodes: DataFrame, weights: DataFrame, label_key: str
) -> DataFrame:
    """Predict the `label_key` tag of weighted and unknown roads from their other tags and geometry.

    Labelled roads whose id is a multiple of five are held out as the `test` split. Naive Bayes
    handles frequently missing features, trains in one pass, and depends only on counts, so
    predictions are deterministic regardless of partitioning.
    """
    classes = (
        parse_weight_table(weights)
        .where(F.col("tag_key") == label_key)
        .selectExpr("tag_value AS road_class", "weight")
    )
    classes = broadcast_if_small(classes)
    roads = (
        ways.withColumn("road_class", F.try_element_at("tags", F.lit(label_key)))
        .withColumn("tags", F.map_filter("tags", lambda key, _: key != label_key))
        .join(classes, "road_class", "left")
        .where(f"weight IS NOT NULL OR road_class = '{UNKNOWN_CLASS}'")
    )
    features = materialize(
        _extract_road_features(resolve_way_coordinates(roads, nodes))
    )
    predictions = _predict(features, features.where("split = 'train'"))
    with_weights = predictions.join(
        classes.toDF("predicted_class", "predicted_weight"), "predicted_class", "left"
    )
    return with_weights.select(
        "way_id", "road_class", "split", "predicted_class", "predicted_weight"
    )


def _extract_road_features(roads: DataFrame) -> DataFrame:
    length_sql = (
        f"IF(is_whole, {geometry.path_length_km_sql('struct(lons, lats)')}, NULL)"
    )
    shape_features_sql = f"""
        IF(is_whole,
           array(concat('segment length ', floor(2 * log2(1 + 1000 * km / (size(refs) - 1)))),
                 concat('nodes ', floor(log2(size(refs)))),
                 IF({IS_CLOSED}, 'closed', 'open')),
           array())"""
    return roads.select(
        "*", F.expr(length_sql).alias("km"), tags.sorted_tags("tags").alias("others")
    ).selectExpr(
        "way_id",
        "road_class",
        f"""CASE WHEN road_class = '{UNKNOWN_CLASS}' THEN 'apply'
                 WHEN way_id % 5 = 0 THEN 'test' ELSE 'train' END AS split""",
        f"concat(array_compact(others), {shape_features_sql}) AS traits",
    )


def _predict(roads: DataFrame, train: DataFrame) -> DataFrame:
    """Fit Naive Bayes with one row per feature, however rare, and score each road using a salted join."""
    class_counts = (
        train.groupBy("road_class")
        .count()
        .orderBy(F.desc("count"), "road_class")
        .collect()
    )
    if not class_counts:
        return roads.withColumn("predicted_class", F.lit(None).cast("string"))
    priors = {
        label: count / sum(count for _, count in class_counts)
        for label, count in class_counts
    }

    def log_likelihood(label: str) -> Column:
        feature_count = F.count_if(F.col("road_class") == label)
        return F.round(
            F.log1p(feature_count / (_PRIOR_PSEUDOCOUNT * priors[label]))
            * _FIXED_POINT_SCALE
        ).cast("bigint")

    train_features = train.selectExpr("road_class", "explode(traits) AS trait")
    log_likelihoods = materialize(
        train_features.groupBy("trait").agg(
            F.array(*map(log_likelihood, priors)).alias("evidence")
        )
    )
    feature_scores = salted_join(
        roads.selectExpr("way_id", "explode(traits) AS trait"),
        log_likelihoods,
        ["trait"],
        ["way_id"],
    )
    log_priors = [
        round(math.log(prior) * _FIXED_POINT_SCALE) for prior in priors.values()
    ]
    scores = F.array(
        *(
            F.sum(F.col("evidence")[i]) + log_prior
            for i, log_prior in enumerate(log_priors)
        )
    )
    argmax = F.expr("int(coalesce(array_position(scores, array_max(scores)), 1))")
    scored = roads.join(
        feature_scores.groupBy("way_id").agg(scores.alias("scores")), "way_id", "left"
    )
    return materialize(
        scored.withColumn(
            "predicted_class", F.element_at(F.lit(list(priors)), argmax)
        ).drop("scores")
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the test accuracy and the majority-class baseline accuracy."""
    class_counts = predictions.groupBy("road_class").agg(
        F.expr("count_if(split = 'train') AS trained"),
        F.expr("count_if(split = 'test') AS tested"),
        F.expr("count_if(split = 'test' AND predicted_class = road_class) AS hits"),
    )
    return class_counts.selectExpr(
        "sum(trained) AS train_rows",
        "sum(tested) AS test_rows",
        "try_divide(sum(hits), sum(tested)) AS accuracy",
        "try_divide(min_by(tested, struct(-trained, road_class)), sum(tested)) AS baseline_accuracy",
    )


def cluster_blocks(
    layers: DataFrame, clusters: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster blocks by each tag key's share of their total value.

    Returns each block's `cluster` and `distance` from its centroid, and the centroids themselves.
    K-means is initialized on a small hash-based sample, then iterates over all blocks until fewer
    than 1% would be reassigned. Each iteration lowers the summed squared distances, which guarantees
    convergence. Feature vectors stay sparse, with one row per block and key.
    """
    key_totals = (
        layers.withColumns(cell_block_columns())
        .groupBy(*BLOCK_KEY, tags.tag_key("tag").alias("tag_key"))
        .agg(F.expr("sum(layer_value) AS value"))
    )
    with_block_totals = key_totals.selectExpr(
        "*", f"sum(value) OVER (PARTITION BY {', '.join(BLOCK_KEY)}) AS value_sum"
    )
    shares = materialize(
        with_block_totals.selectExpr("* EXCEPT (value)", "value / value_sum AS share")
    )
    blocks = _with_centroid_distances(
        shares.withColumn("cluster", F.lit(0)),
        _init_centroids(shares, clusters, seed),
        clusters,
    )
    while True:
        assignments = blocks.selectExpr(*BLOCK_KEY, "nearest AS cluster")
        members = shares.join(assignments, list(BLOCK_KEY))
        sums = members.groupBy("cluster", "tag_key").agg(
            F.expr(f"sum(bigint(round(share * {_FIXED_POINT_SCALE}))) AS sum")
        )
        centroids = materialize(
            sums.join(
                F.broadcast(assignments.groupBy("cluster").count()), "cluster"
            ).selectExpr(
                "cluster",
                "tag_key",
                f"sum / {_FIXED_POINT_SCALE} / count AS mean_share",
                "count AS block_count",
            )
        )
        blocks = _with_centroid_distances(members, centroids, clusters)
        if (
            blocks.selectExpr("avg(int(nearest <> cluster))").first()[0] or 0
        ) < _CONVERGENCE_TOLERANCE:
            return (
                blocks.selectExpr(
                    *BLOCK_KEY,
                    "value_sum",
                    "cluster",
                    "sqrt(squares[cluster]) AS distance",
                ),
                centroids,
            )


def _with_centroid_distances(
    members: DataFrame, centroids: DataFrame, clusters: int
) -> DataFrame:
    """Compute each block's squared distances to the centroids (`squares`) and its `nearest` cluster."""
    centroid_stats = (
        centroids.groupBy("cluster")
        .agg(F.expr("count(*)"), F.expr("sum(pow(mean_share, 2))"))
        .collect()
    )
    distance_exprs = ["double('inf')"] * clusters
    for cluster, key_count, squared_norm in centroid_stats:
        mean_sql = f"try_element_at(means, {cluster})"
        missing_keys_sql = f"IF(count({mean_sql}) = {key_count}, 0, greatest({squared_norm!r}D - coalesce(sum(pow({mean_sql}, 2)), 0), 0))"
        distance_exprs[cluster] = (
            f"sum(pow(share - coalesce({mean_sql}, 0), 2)) + {missing_keys_sql}"
        )
    centroids_by_key = centroids.groupBy("tag_key").agg(
        F.expr("map_from_entries(collect_list((cluster, mean_share))) AS means")
    )
    joined = salted_join(
        members, centroids_by_key, ["tag_key"], spread_by=BLOCK_KEY, how="left"
    )
    blocks = joined.groupBy(*BLOCK_KEY, "value_sum", "cluster").agg(
        F.expr(f"array({', '.join(distance_exprs)}) AS squares")
    )
    rounded_sql = "transform(squares, square -> round(square, 12))"
    return materialize(
        blocks.selectExpr(
            "*",
            f"int(array_position({rounded_sql}, array_min({rounded_sql})) - 1) AS nearest",
        )
    )


def _init_centroids(shares: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Return the centroids of the best of several k-means++ runs on up to `_INIT_SAMPLE_BLOCKS` blocks."""
    sampled_blocks = (
        shares.select(*BLOCK_KEY)
        .distinct()
        .orderBy(F.xxhash64(*BLOCK_KEY, F.lit(seed)))
        .limit(_INIT_SAMPLE_BLOCKS)
    )
    sample = (
        shares.join(F.broadcast(sampled_blocks), list(BLOCK_KEY)).toArrow().to_pandas()
    )
    features = (
        sample.pivot(index=list(BLOCK_KEY), columns="tag_key", values="share")
        .fillna(0.0)
        .sort_index()
    )
    rng = np.random.default_rng(seed)
    runs = [
        _k_means(features.to_numpy(), clusters, rng)
        for _ in range(_INIT_RUNS if len(sample) else 0)
    ]
    _, centroids = min(runs, key=lambda run: run[0], default=(0, []))
    rows = [
        (i, key, share)
        for i, centroid in enumerate(centroids)
        for key, share in zip(features.columns, centroid)
        if share
    ]
    return literal_rows(
        shares.sparkSession, rows, "cluster int, tag_key string, mean_share double"
    )


def _k_means(
    points: np.ndarray, clusters: int, rng: np.random.Generator
) -> tuple[float, list[np.ndarray]]:
    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids = [rng.choice(points)]
    while (
        len(centroids) < clusters
        and (min_sq_distances := squared_distances(centroids).min(axis=0)).any()
    ):
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    for _ in range(_INIT_MAX_ITERATIONS):
        assignments = squared_distances(centroids).argmin(axis=0)
        centroids = [
            points[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        ]
    return squared_distances(centroids).min(axis=0).sum(), centroids
