"""Tests for tip models and pickup clustering, using held-out and synthetic data."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.builders import EAST, WEST, make_trip, trips
from tests.comparison import assert_rows_equal, run_duckdb_query, rows_of
from tripscope.models import regression
from tripscope.models.clusters import pickup_clusters
from tripscope.models.encoding import fit_encoder
from tripscope.models.features import tip_features, with_rate_group
from tripscope.models.forests import is_truncation_of
from tripscope.operators.sampling import train_test_split
from tripscope.plans import models, shared_sql, tips
from tripscope.sources.tables import create_small_dataframe


def test_encoder_orders_by_frequency_and_encodes_unknown_categories_as_zeros(spark):
    columns = {"kind": "STRING", "miles": "DOUBLE", "blank": "STRING"}
    train_df = create_small_dataframe(
        spark,
        [(kind, 2.0, None) for kind in ("z", "z", "a", "B", "", None, None, None)],
        columns,
    )
    encoder = fit_encoder(train_df, ["kind", "blank", "miles"])
    assert encoder.terms == ["kind=z", "kind=", "kind=B", "kind=a", "miles"]
    test_df = create_small_dataframe(
        spark, [("B", 1.0, None), ("unseen", 2.0, "x"), (None, 3.0, None)], columns
    )
    assert_rows_equal(
        encoder.encode(test_df).select("kind", vector_to_array("features")),
        [("B", [0, 0, 1, 0, 1]), ("unseen", [0, 0, 0, 0, 2]), (None, [0, 0, 0, 0, 3])],
    )


def test_rare_null_and_invalid_rate_codes_are_grouped_as_other(spark):
    codes = ["1"] * 194 + [" +2", "02", "5", None, "1.0", "err"]
    grouped_df = with_rate_group(
        create_small_dataframe(
            spark, [(code,) for code in codes], {"rate_code": "STRING"}
        )
    )
    assert_rows_equal(
        grouped_df.groupBy("rate_group").count(), [("1", 194), ("2", 2), ("other", 4)]
    )


def test_linear_model_fits_reloads_and_handles_unseen_categories(
    spark, zones, tmp_path
):
    rng = Random(0)

    def make_tipped_trip(fare: float, **overrides) -> dict:
        return make_trip(
            dropoff=rng.choice([WEST, EAST]),
            tip_amount=0.2 * fare,
            total_amount=1.2 * fare,
            **overrides,
        )

    train_df = tip_features(
        trips(spark, *[make_tipped_trip(rng.uniform(5, 50)) for _ in range(200)]), zones
    )
    model = regression.train(train_df, regression.linear(l1_share=0, penalty=1e-6))
    model.save(str(tmp_path / "model"))
    test_df = tip_features(
        trips(
            spark,
            make_tipped_trip(30.0, payment_type="NEW", vendor_id=None),
            make_tipped_trip(-10.0),
        ),
        zones,
    )
    predictions = rows_of(model.transform(test_df).select("trip_id", "prediction"))
    assert [tip for _, tip in predictions] == pytest.approx([6, 0], abs=0.01)
    assert (
        rows_of(
            PipelineModel.load(str(tmp_path / "model"))
            .transform(test_df)
            .select("trip_id", "prediction")
        )
        == predictions
    )


def test_models_are_robust_to_a_single_tip_outlier(spark, data_dir):
    features_df = models.tip_features(spark, data_dir)
    outlier_id = train_test_split(features_df)[0].agg(F.min("trip_id")).first()[0]
    with_outlier_df = features_df.withColumn(
        "tip_amount", expr(f"IF(trip_id = {outlier_id}, 1500, tip_amount)")
    )
    grid = [*regression.LINEAR_GRID, regression.forest(5, 32)]
    metrics_df = regression.compare_models(with_outlier_df, grid)
    baseline, *model_metrics = rows_of(metrics_df.select("model", "rmse", "mae"))
    assert all(
        rmse < baseline[1] and mae < baseline[2] for _, rmse, mae in model_metrics
    )


def test_linear_model_fits_rare_category_with_consistently_high_tips(spark, zones):
    trip_records = [make_trip(tip_amount=2.0, total_amount=12.0)] * 995
    trip_records += [
        make_trip(tip_amount=60.0, total_amount=70.0, payment_type="RARE")
    ] * 5
    features_df = tip_features(trips(spark, *trip_records), zones)
    predictions_df = regression.train(features_df, regression.linear(0)).transform(
        features_df
    )
    assert predictions_df.agg(F.max("prediction")).first()[0] == pytest.approx(
        60, abs=1
    )


def test_tuning_holds_out_at_least_one_validation_row(spark, zones):
    features_df = tip_features(
        trips(spark, make_trip(tip_amount=1.0), make_trip(tip_amount=4.0)), zones
    )
    with regression.training(features_df) as trainer:
        (score,) = trainer.search([regression.linear(0)])
    assert score.validation_mae == pytest.approx(3)
    with regression.training(features_df.where("trip_id = 1")) as trainer:
        with pytest.raises(ValueError, match="at least two trips"):
            trainer.search([regression.linear(0)])


def test_training_requires_non_empty_input(spark, zones):
    empty_df = tip_features(trips(spark), zones)
    with pytest.raises(ValueError, match="no rows"):
        regression.train(empty_df, regression.linear(0))
    expected = [(model, 0, 0, None, None) for model in ("baseline", "linear", "forest")]
    assert_rows_equal(regression.compare_models(empty_df), expected)


@pytest.mark.parametrize(
    "layout", ["one_partition", "one_per_core", "one_full_among_empty"]
)
def test_training_partition_size_is_bounded_for_high_dimensional_features(
    spark, layout
):
    n_cores = spark.sparkContext.defaultParallelism
    n_categories = 4000
    n_rows = 20_000 * n_cores
    ids_df = {
        "one_partition": spark.range(n_rows, numPartitions=1),
        "one_per_core": spark.range(n_rows, numPartitions=n_cores),
        "one_full_among_empty": spark.range(
            4 * n_cores * n_rows, numPartitions=4 * n_cores
        ),
    }[layout].where(f"id < {n_rows}")
    features_df = ids_df.selectExpr(
        "id AS trip_id",
        "double(id) AS tip_amount",
        f"string(id % {n_categories}) AS kind",
    )
    with regression.training(features_df, ["kind"]) as trainer:
        by_partition = trainer.encoded.groupBy(spark_partition_id())
        _, row_counts, tip_sums = zip(
            *by_partition.agg(F.count("*"), F.sum("tip_amount")).collect()
        )
    assert (sum(row_counts), sum(tip_sums)) == (n_rows, sum(range(n_rows)))
    # Random forest training stores four bytes per vector element, including zeros.
    assert max(row_counts) * n_categories * 4 < 150e6


def test_forest_tuning_bounds_partition_size_and_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(regression, "TASK_BYTES", 20_000)
    partition_sizes = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        partition_sizes.append(
            [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    n_rows = 400 * spark.sparkContext.defaultParallelism
    features_df = spark.range(n_rows).selectExpr(
        "id AS trip_id", "id % 50 / 5 AS tip_amount", "double(id % 50) AS fare"
    )
    grid = [regression.forest(1, 16), regression.forest(2, 16)]
    predictions_df = regression.predict_tips(features_df, grid, ["fare"])
    assert len(partition_sizes) == 3 and max(map(max, partition_sizes)) < 150
    assert (
        sum(partition_sizes[-1]) == predictions_df.where("data_split = 'train'").count()
    )
    assert predictions_df.count() == n_rows
    reversed_df = features_df.orderBy(desc("trip_id"))
    assert_rows_equal(
        regression.predict_tips(reversed_df, grid, ["fare"]), rows_of(predictions_df)
    )


@pytest.fixture
def grown_forests(monkeypatch) -> list[tuple[int, int]]:
    """Record (maxDepth, maxBins) for each random forest fitted during the test."""
    fitted_params = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        fitted_params.append((estimator.getMaxDepth(), estimator.getMaxBins()))
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    return fitted_params


def generate_edge_case_trips(count: int) -> list[dict]:
    """Generate trips with null and empty categories, duplicating every fifth with the same ID."""
    rng, trip_records = Random(0), []
    for trip_id in range(count):
        fare = rng.uniform(5, 50)
        payment_type = rng.choice(["CARD", "CARD", "CASH", "", None])
        tip = fare * rng.uniform(0.1, 0.3) if payment_type == "CARD" else 0.0
        payment_fields = {
            "payment_type": payment_type,
            "tip_amount": tip,
            "total_amount": fare + tip,
        }
        trip_records.append(
            make_trip(
                trip_id=trip_id,
                vendor_id=None,
                trip_distance=fare / 3,
                **payment_fields,
            )
        )
    return trip_records + trip_records[::5]


def test_comparison_fits_only_deepest_forests_and_best_candidate(
    spark, zones, grown_forests
):
    regression.compare_models(
        tip_features(trips(spark, *generate_edge_case_trips(300)), zones)
    )
    assert sorted(grown_forests[:-1]) == [(5, 16), (5, 32), (5, 64)]


@pytest.mark.parametrize("n_rides", [2, 600])
def test_forests_score_the_same_with_shared_trees(spark, zones, grown_forests, n_rides):
    unshareable_forests = [
        regression.forest(2, 16, seed=7),
        regression.forest(2, 16, min_leaf_share=0.3),
    ]
    grid = [
        regression.linear(0),
        *regression.FOREST_GRID,
        regression.forest(4, 32),
        *unshareable_forests,
    ]
    with regression.training(
        tip_features(trips(spark, *generate_edge_case_trips(n_rides)), zones)
    ) as trainer:
        shared_scores = trainer.search(grid, share_trees=True)
        assert sorted(grown_forests) == [(2, 16), (2, 16), (5, 16), (5, 32), (5, 64)]
        independent_scores = trainer.search(grid)
    assert shared_scores == [
        (c, pytest.approx(mae, rel=1e-12), chosen)
        for c, mae, chosen in independent_scores
    ]


def test_trees_are_not_shared_when_levels_require_multiple_training_passes(spark):
    shallow, deep = (regression.forest(depth, 64).estimator() for depth in (2, 5))
    assert is_truncation_of(shallow, deep, n_features=100)
    assert not is_truncation_of(shallow, deep, n_features=100_000)


@pytest.mark.parametrize(
    "query",
    [models.linear_tip_model, models.forest_tip_model, models.rate_code_tip_model],
)
def test_tuned_models_outperform_mean_baseline_on_test_set(
    spark, data_dir, query, caplog
):
    caplog.set_level("INFO", "tripscope")
    pdf = query(spark, data_dir).toArrow().to_pandas()
    train = pdf[pdf.data_split == "train"]
    test = pdf[pdf.data_split == "test"]
    assert pdf.trip_id.is_unique and (pdf.prediction >= 0).all()
    model_errors = test.tip_amount - test.prediction
    baseline_errors = test.tip_amount - train.tip_amount.mean()
    assert model_errors.abs().mean() < baseline_errors.abs().mean()
    assert (model_errors**2).mean() < (baseline_errors**2).mean()
    logged_metrics = caplog.records[-1].args
    assert logged_metrics == pytest.approx(
        ((model_errors**2).mean() ** 0.5, model_errors.abs().mean())
    )


def test_comparison_scores_all_models_on_the_same_rows(spark, data_dir):
    baseline, forest, linear = rows_of(models.tip_prediction_report(spark, data_dir))
    n_trips = len(
        run_duckdb_query(f"WITH {shared_sql.CLEAN_PARSED} FROM clean", data_dir)
    )
    assert (baseline[0], forest[0], linear[0]) == ("baseline", "forest", "linear")
    assert baseline[1] == n_trips and abs(
        baseline[2] - 0.3 * n_trips
    ) < 2.3 * math.sqrt(n_trips)
    for metrics in (forest, linear):
        assert metrics[1:3] == baseline[1:3]
        assert metrics[3] < baseline[3] and metrics[4] < min(baseline[4], metrics[3])


def test_grid_search_selects_lowest_mae_per_model_type(spark, data_dir):
    scores = models.tune_tip_models(spark, data_dir).toArrow().to_pandas()
    assert scores.groupby("model").size().to_dict() == {"forest": 9, "linear": 3}
    assert set(scores.index[scores.chosen]) == set(
        scores.groupby("model").validation_mae.idxmin()
    )
    deep_mae, shallow_mae = (
        scores.validation_mae[scores.candidate.str.startswith(f"depth={d}")]
        for d in (5, 1)
    )
    assert deep_mae.max() < shallow_mae.min()


def test_coefficients_match_coordinate_descent_lasso_loss(spark, data_dir):
    pdf = run_duckdb_query(models.TIP_FEATURES_SQL, data_dir).to_pandas()
    terms = (
        models.linear_tip_coefficients(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("term")
    )
    intercept, terms = terms.coefficient["intercept"], terms.drop("intercept")
    parsed_terms = [term.partition("=") for term in terms.index]
    x = np.column_stack(
        [
            pdf[name] == value if is_category else pdf[name]
            for name, is_category, value in parsed_terms
        ]
    )
    y = pdf.tip_amount.to_numpy()
    std_devs = x.std(axis=0, ddof=1)
    assert terms.std_dev.to_numpy() == pytest.approx(std_devs)

    x_scaled = (x - x.mean(axis=0)) / std_devs
    weights = np.zeros(len(terms))
    residual = y - y.mean()
    for index in list(range(len(terms))) * 30:
        residual = residual + x_scaled[:, index] * weights[index]
        rho = x_scaled[:, index] @ residual / len(y)
        weights[index] = np.sign(rho) * max(abs(rho) - 0.1, 0)
        residual = residual - x_scaled[:, index] * weights[index]
    reference_loss = (residual**2).mean() / 2 + 0.1 * np.abs(weights).sum()
    coefficients = terms.coefficient.to_numpy()
    assert ((y - intercept - x @ coefficients) ** 2).mean() / 2 + 0.1 * np.abs(
        coefficients
    ) @ std_devs < 1.001 * reference_loss


def test_new_trip_predictions_outperform_mean_baseline(spark, data_dir):
    ((mean_tip,),) = rows_of(
        run_duckdb_query(
            f"WITH {shared_sql.CLEAN} SELECT avg(tip_amount) FROM clean", data_dir
        )
    )
    new_trips = run_duckdb_query(
        f"WITH {shared_sql.CLEAN_PARSED} SELECT trip_id, tip_amount FROM clean",
        data_dir,
    )
    scored_trips = models.score_new_trips(spark, data_dir).toArrow()
    assert_rows_equal(scored_trips.drop_columns("prediction"), rows_of(new_trips))
    pdf = scored_trips.to_pandas()
    assert (pdf.tip_amount - pdf.prediction).abs().mean() < (
        pdf.tip_amount - mean_tip
    ).abs().mean()


def test_centroids_are_the_means_of_their_assigned_pickups(spark, data_dir):
    city_filter = "x > -74.2 AND x < -73.6 AND y > 40.5 AND y < 41"
    pickups_sql = f"""WITH {shared_sql.CLEAN}
        SELECT pickup_x AS x, pickup_y AS y FROM clean WHERE {city_filter}"""
    points = run_duckdb_query(pickups_sql, data_dir).to_pandas().to_numpy()
    clusters = rows_of(tips.pickup_clusters(spark, data_dir))
    centroids = [cluster[1:3] for cluster in clusters]
    sq_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    assert [cluster[0] for cluster in clusters] == list(
        range(8)
    ) and centroids == sorted(centroids)
    for cluster_id, x, y, n_trips, sse in clusters:
        in_cluster = sq_distances.argmin(axis=1) == cluster_id
        assert (n_trips, sse) == (
            in_cluster.sum(),
            pytest.approx(sq_distances[in_cluster, cluster_id].sum()),
        )
        assert math.dist((x, y), points[in_cluster].mean(axis=0)) < 0.001
    assert (
        sq_distances.min(axis=1).sum()
        < 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_nearby_distinct_pickups_each_become_a_centroid_when_fewer_than_k(
    spark, n_points
):
    points = [(-74 + 1e-5 * (i + 1), 40.75) for i in range(n_points)]
    clusters_df = pickup_clusters(
        trips(spark, *[make_trip(pickup=point) for point in points * 2])
    )
    assert_rows_equal(
        clusters_df, [(i, *point, 2, 0.0) for i, point in enumerate(points)]
    )
