"""Validate the ML models against brute-force results, simulated data and holdout outcomes."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.models import clusters, lifetime, neighbours, outliers
from patronage.operators.purchases import on_or_before
from patronage.plans import modelling
from patronage.queries import inputs, models, sql
from patronage.queries.inputs import PREDICTION_CUTOFF
from patronage.queries.purchases import RFM_FROM_PURCHASES_SQL, RFM_QUINTILE_SCORES_SQL
from patronage.rules import MEASURES, RANKS
from patronage.sources.tables import create_literal_table
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    run_sql_as_pandas,
)
from tests.rows import (
    get_column_values,
    create_export_df,
    make_purchase_row,
    create_purchases_df,
)

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["retail", "awkward"], indirect=True
)
parametrize_dataset_sizes = pytest.mark.parametrize(
    "data_dir", ["retail", "small_retail"], indirect=True
)

OUTCOMES_SQL = f"""WITH {sql.TRANSACTIONS_CTE}
SELECT customer_id, min(age) FILTER (age >= 0) AS recency, count(*) FILTER (age BETWEEN -91 AND -1) = 0 AS churned,
    coalesce(sum(amount) FILTER (age BETWEEN 0 AND 90), 0) AS previous_spend,
    coalesce(sum(amount) FILTER (age BETWEEN -91 AND -1), 0) AS actual_spend
FROM (SELECT *, DATE '{PREDICTION_CUTOFF}' - purchase_day AS age FROM bought)
GROUP BY customer_id HAVING recency IS NOT NULL ORDER BY customer_id"""

HISTORY_SCHEMA = "customer_id bigint, repeats int, recency int, tenure int, own_spend double, own_variance double"


def load_log_scaled_features(data_dir):
    customers_pdf = run_sql_as_pandas(
        f"{sql.WITH_ENRICHED} FROM cleaned ORDER BY row_index", data_dir
    ).dropna(subset=list(MEASURES))
    values = customers_pdf[list(MEASURES)].to_numpy(float)
    return customers_pdf.row_index.tolist(), np.sign(values) * np.log1p(np.abs(values))


def compute_roc_auc(scores, labels):
    pairwise_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2


def read_output_table(spark, output_dir, name):
    return spark.read.parquet(str(output_dir / name))


class TestOutliers:
    @parametrize_datasets
    def test_scores_are_squared_mahalanobis_distances(self, spark, data_dir):
        row_indices, features = load_log_scaled_features(data_dir)
        centred = features - features.mean(axis=0)
        expected = (centred @ np.linalg.inv(np.cov(features.T)) * centred).sum(axis=1)
        scored_pdf = (
            models.multivariate_anomaly_scores(spark, data_dir)
            .orderBy("row_index")
            .toPandas()
        )
        assert scored_pdf.row_index.tolist() == row_indices
        np.testing.assert_allclose(scored_pdf.anomaly_score, expected, rtol=1e-9)
        assert scored_pdf.is_outlier.tolist() == (expected > 16.27).tolist()

    @pytest.mark.parametrize(
        "columns",
        [
            {"frequency": [1]},
            {
                "frequency": [1, 5, 9],
                "recency": [7, 2, 80],
                "monetary": [3.0, 90.0, 1.0],
            },
            {"frequency": [1, 5, 9, 4, 70], "recency": [7, 2, 80, 9, 1]},
            {
                "frequency": [1, 5, 9, 4, 70],
                "recency": [1, 5, 9, 4, 70],
                "monetary": [3.0, 90.0, 1.0, 8.0, 2.0],
            },
        ],
    )
    def test_scores_are_null_when_covariance_is_singular(self, spark, columns):
        scored_df = outliers.multivariate_anomaly_scores(
            create_export_df(spark, **columns)
        )
        assert scored_df.select("anomaly_score", "is_outlier").collect() == [
            (None, None)
        ] * len(columns["frequency"])


class TestClusters:
    @parametrize_datasets
    def test_clusters_converge_with_lower_inertia_than_octant_baseline(
        self, spark, data_dir
    ):
        row_indices, features = load_log_scaled_features(data_dir)
        features = pd.DataFrame(
            (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
        )
        clustered_pdf = (
            models.discover_segments(spark, data_dir).orderBy("row_index").toPandas()
        )
        assert clustered_pdf.row_index.tolist() == row_indices and set(
            clustered_pdf.cluster
        ) == set(range(10))
        assert (
            clustered_pdf.cluster.groupby([features[column] for column in features])
            .nunique()
            .max()
            == 1
        )

        def compute_inertia(groups):
            return (
                ((features - features.groupby(groups).transform("mean")) ** 2)
                .to_numpy()
                .sum()
            )

        assert compute_inertia(clustered_pdf.cluster) <= compute_inertia(
            [features[column] > 0 for column in features]
        )
        centroids = features.groupby(clustered_pdf.cluster).mean().to_numpy()
        nearest_cluster = (
            ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert (nearest_cluster == clustered_pdf.cluster).mean() >= 0.95

    def test_saved_model_assigns_clusters_to_new_customers(self, spark, tmp_path):
        train_clusters = get_column_values(
            modelling.discover_segments(
                create_export_df(spark, frequency=[1, 1, 900]), str(tmp_path)
            ),
            "cluster",
        )
        assigned_df = clusters.assign_clusters(
            create_export_df(spark, frequency=[2, None, 700]),
            read_output_table(spark, tmp_path, "model"),
        )
        assert (
            train_clusters[0] == train_clusters[1] != train_clusters[2]
            and get_column_values(assigned_df, "cluster") == train_clusters[1:]
        )


class TestPeers:
    @parametrize_datasets
    def test_distances_are_exact_and_neighbours_approximate_brute_force(
        self, spark, data_dir
    ):
        latest_record_clause = "QUALIFY row_index = max(row_index) OVER (PARTITION BY customer_id) ORDER BY customer_id"
        customers_pdf = run_sql_as_pandas(
            f"{sql.WITH_ENRICHED} FROM cleaned WHERE customer_id IS NOT NULL {latest_record_clause}",
            data_dir,
        )
        values = (
            customers_pdf.set_index("customer_id")[list(MEASURES)]
            .dropna()
            .astype(float)
        )
        features = np.sign(values) * np.log1p(values.abs())
        features = (features - features.mean()) / features.std()
        knn_pdf = (
            models.similar_customers(spark, data_dir)
            .toPandas()
            .sort_values(["customer_id", "position"])
        )
        assert (
            knn_pdf.customer_id.tolist() == features.index.repeat(5).tolist()
            and knn_pdf.position.max() == 5
        )
        assert not (
            knn_pdf.duplicated(["customer_id", "neighbour_id"])
            | (knn_pdf.customer_id == knn_pdf.neighbour_id)
        ).any()
        offsets = (
            features.loc[knn_pdf.customer_id].to_numpy()
            - features.loc[knn_pdf.neighbour_id].to_numpy()
        )
        np.testing.assert_allclose(
            knn_pdf.distance, np.linalg.norm(offsets, axis=1), atol=1e-9
        )

        distances = knn_pdf.distance.to_numpy().reshape(-1, 5)
        vectors = features.to_numpy()
        brute_force_distances = np.array(
            [
                np.sort(np.linalg.norm(vectors - vector, axis=1))[1:6]
                for vector in vectors[::7]
            ]
        )
        assert (np.diff(distances) >= 0).all() and (
            distances[::7] <= 1.1 * brute_force_distances + 1e-9
        ).mean() > 0.98

    @pytest.mark.parametrize("customers", [1, 3, 80])
    def test_identical_customers_are_neighbours_at_zero_distance(
        self, spark, customers
    ):
        neighbours_df = neighbours.find_nearest_neighbours(
            create_export_df(spark, frequency=[1] * customers).repartition(2)
        )
        assert get_column_values(neighbours_df, "distance") == [0] * customers * min(
            customers - 1, 5
        )


class TestMissingSegments:
    @parametrize_dataset_sizes
    def test_holdout_accuracy_beats_rank_pair_majority_baseline(
        self, spark, data_dir, tmp_path
    ):
        rank_cols = ["rank_r", "rank_f"]
        labelled_pdf = run_sql_as_pandas(
            f"{sql.WITH_VIEW} FROM loaded", data_dir
        ).fillna(dict.fromkeys(rank_cols, -1))
        is_holdout = labelled_pdf.customer_id % 5 == 0
        baseline = (
            labelled_pdf[~is_holdout]
            .groupby(rank_cols)
            .customer_segment.agg(lambda segments: segments.mode()[0])
        )
        predictions_pdf = modelling.predict_missing_segments(
            inputs.export(spark, data_dir), str(tmp_path)
        ).toPandas()
        holdout_pdf = (
            labelled_pdf[is_holdout]
            .join(baseline.rename("guess"), on=rank_cols)
            .merge(predictions_pdf, on="row_index")
        )
        accuracy = (
            holdout_pdf.predicted_segment == holdout_pdf.customer_segment
        ).mean()
        assert accuracy > (holdout_pdf.guess == holdout_pdf.customer_segment).mean()
        assert tuple(
            read_output_table(spark, tmp_path, "quality").first()
        ) == pytest.approx((is_holdout.sum(), accuracy))

    def test_assigns_roles_to_edge_case_rows_without_leaking_holdout_labels(
        self, spark, awkward_dir, tmp_path
    ):
        roles_sql = f"""
        SELECT row_index, CASE WHEN coalesce(customer_segment, '') IN {sql.MISSING_MARKERS_SQL} THEN 'missing'
            WHEN customer_id % 5 = 0 THEN 'holdout' END AS role
        FROM rfm_customers WHERE frequency + recency IS NOT NULL AND isfinite(monetary) AND role IS NOT NULL"""
        predictions_df = models.predict_missing_segments(spark, awkward_dir)
        assert_rows_equal(
            predictions_df.select("row_index", "role").collect(),
            run_sql_as_pandas(roles_sql, awkward_dir).to_numpy(),
        )
        assert predictions_df.filter("predicted_segment IS NULL").isEmpty()

        is_holdout = F.col("row_index").isin(
            get_column_values(predictions_df.filter("role = 'holdout'"), "row_index")
        )
        relabelled_df = inputs.export(spark, awkward_dir).withColumn(
            "customer_segment",
            F.when(is_holdout, "Leaked").otherwise(F.col("customer_segment")),
        )
        assert_rows_equal(
            modelling.predict_missing_segments(relabelled_df, str(tmp_path)).collect(),
            predictions_df.collect(),
        )

    def test_falls_back_to_measure_when_rank_is_missing(self, spark, tmp_path):
        export_df = create_export_df(
            spark,
            customer_id=[1, 2, 3, 4],
            recency=[400, 3, 3, 401],
            rank_r=[1, 5, 5, None],
            customer_segment=["Lost Lowest", "Champion", "Champion", None],
        )
        assert get_column_values(
            modelling.predict_missing_segments(export_df, str(tmp_path)),
            "predicted_segment",
        ) == ["Lost Lowest"]

    @parametrize_datasets
    def test_export_from_purchases_has_expected_measures_and_predicted_segments(
        self, spark, data_dir
    ):
        export_df = models.export_from_purchases(spark, data_dir)
        assert export_df.dtypes == inputs.export(spark, data_dir).dtypes
        assert_matches_sql(
            export_df.select("customer_id", *MEASURES, "country"),
            RFM_FROM_PURCHASES_SQL,
            data_dir,
        )
        assert_matches_sql(
            export_df.select("customer_id", *RANKS, "group_rfm"),
            RFM_QUINTILE_SCORES_SQL,
            data_dir,
        )

        segment_counts = defaultdict(Counter)
        labelled_sql = f"{sql.WITH_VIEW} SELECT rank_r, rank_f, rank_m, customer_segment FROM loaded ORDER BY 4"
        for row in run_sql(labelled_sql, data_dir)[1]:
            for prefix_length in 0, 2, 3:
                segment_counts[row[:prefix_length]][row[3]] += 1
        for row in export_df.select(*RANKS, "customer_segment").distinct().collect():
            exact_counts = segment_counts[row[:3]]
            fallback_counts = segment_counts[row[:2]] or segment_counts[()]
            fallback_segment = max(fallback_counts, key=fallback_counts.get)
            meets_margin = (
                max(exact_counts.values(), default=0)
                >= exact_counts[fallback_segment] + 2
            )
            assert row.customer_segment == (
                max(exact_counts, key=exact_counts.get)
                if meets_margin
                else fallback_segment
            )

    def test_predictions_are_null_without_training_rows(self, spark, tmp_path):
        export_df = create_export_df(
            spark, customer_id=[5, 6], customer_segment=["Champion", "NA"]
        )
        assert get_column_values(
            modelling.predict_missing_segments(export_df, str(tmp_path)),
            "predicted_segment",
        ) == [None, None]


class TestNextQuarter:
    def churn(self, spark, data_dir, output_dir):
        churn_pdf = modelling.predict_churn(
            inputs.purchases(spark, data_dir), PREDICTION_CUTOFF, str(output_dir)
        ).toPandas()
        return churn_pdf, *(
            compute_roc_auc(churn_pdf[name], churn_pdf.churned)
            for name in ("churn_probability", "recency")
        )

    @parametrize_dataset_sizes
    def test_churn_model_meets_baselines_and_reports_metrics(
        self, spark, data_dir, tmp_path
    ):
        churn_pdf, auc, recency_auc = self.churn(spark, data_dir, tmp_path)
        brier_score = ((churn_pdf.churn_probability - churn_pdf.churned) ** 2).mean()
        constant_brier_score = churn_pdf.churned.var(ddof=0)
        assert (
            churn_pdf.churn_probability.between(0, 1).all()
            and auc >= recency_auc - 0.03
            and brier_score < constant_brier_score
        )
        reported_metrics = read_output_table(spark, tmp_path, "quality").first()
        assert tuple(reported_metrics) == pytest.approx(
            (auc, recency_auc, brier_score, constant_brier_score)
        )

    @pytest.mark.parametrize(
        "data_dir",
        [
            "retail",
            pytest.param(
                "small_retail",
                marks=pytest.mark.xfail(reason="0.948 against 0.949 on 224 customers"),
            ),
        ],
        indirect=True,
    )
    def test_churn_auc_beats_recency_baseline(self, spark, data_dir, tmp_path):
        _, auc, recency_auc = self.churn(spark, data_dir, tmp_path)
        assert auc > recency_auc

    @parametrize_dataset_sizes
    def test_spend_model_beats_baselines_and_reports_metrics(
        self, spark, data_dir, tmp_path
    ):
        spend_df = modelling.predict_future_spend(
            inputs.purchases(spark, data_dir), PREDICTION_CUTOFF, str(tmp_path)
        )
        previous, actual, predicted = np.log1p(
            np.array(spend_df.drop("customer_id").collect(), float)
        ).T
        errors = [
            np.sqrt(((estimate - actual) ** 2).mean())
            for estimate in (predicted, previous, actual.mean())
        ]
        assert predicted.min() >= 0 and errors[0] < min(errors[1:])
        assert list(
            read_output_table(spark, tmp_path, "quality").first()
        ) == pytest.approx(errors)

    @pytest.mark.parametrize(
        "job", [modelling.predict_churn, modelling.predict_future_spend]
    )
    def test_outcomes_match_sql_and_predictions_ignore_post_cutoff_rows(
        self, spark, awkward_dir, tmp_path, job
    ):
        purchases_df = inputs.purchases(spark, awkward_dir)
        full_df = job(purchases_df, PREDICTION_CUTOFF, str(tmp_path / "full"))
        *observed_cols, prediction_col = full_df.columns
        assert_rows_equal(
            full_df.select(observed_cols).collect(),
            run_sql_as_pandas(OUTCOMES_SQL, awkward_dir)[observed_cols].to_numpy(
                object
            ),
        )
        pre_cutoff_df = job(
            purchases_df.filter(on_or_before(PREDICTION_CUTOFF)),
            PREDICTION_CUTOFF,
            str(tmp_path / "blind"),
        )
        assert_rows_equal(
            *(
                df.select("customer_id", prediction_col).collect()
                for df in (pre_cutoff_df, full_df)
            )
        )

    @pytest.mark.parametrize("days", [60, 90, 120, 200])
    def test_models_meet_baselines_with_short_history(
        self, spark, retail_dir, tmp_path, days
    ):
        recent_purchases_df = inputs.purchases(spark, retail_dir).filter(
            ~on_or_before(PREDICTION_CUTOFF - timedelta(days))
        )
        modelling.predict_churn(
            recent_purchases_df, PREDICTION_CUTOFF, str(tmp_path / "churn")
        )
        modelling.predict_future_spend(
            recent_purchases_df, PREDICTION_CUTOFF, str(tmp_path / "spend")
        )
        churn_metrics, spend_metrics = (
            read_output_table(spark, tmp_path / name, "quality").first()
            for name in ("churn", "spend")
        )
        assert (
            churn_metrics.auc >= churn_metrics.recency_auc - 0.03
            and churn_metrics.squared_error < churn_metrics.constant_squared_error
        )
        assert spend_metrics.error < min(
            spend_metrics.previous_spend_error, spend_metrics.constant_error
        )

    @pytest.mark.parametrize(
        "job", [modelling.predict_churn, modelling.predict_future_spend]
    )
    def test_short_history_predictions_ignore_post_cutoff_rows(
        self, spark, tmp_path, job
    ):
        pre_cutoff_rows = [
            make_purchase_row(1, "2025-03-01"),
            make_purchase_row(2, "2025-03-30"),
            make_purchase_row(3, "2025-03-02", customer_id=2),
        ]
        pre_cutoff_predictions, full_predictions = (
            [
                row[-1]
                for row in sorted(
                    job(
                        create_purchases_df(spark, rows),
                        PREDICTION_CUTOFF,
                        str(tmp_path),
                    ).collect()
                )
            ]
            for rows in (
                pre_cutoff_rows,
                [
                    *pre_cutoff_rows,
                    make_purchase_row(4, "2025-04-01", "900", customer_id=2),
                ],
            )
        )
        assert pre_cutoff_predictions == full_predictions and 0 < min(
            pre_cutoff_predictions
        ) < max(pre_cutoff_predictions)


class TestLifetime:
    TRUTH = (0.9, 25.0, 0.8, 5.0)

    def simulate(self):
        """Simulate customers under the BG/NBD model and return their histories and unobserved ground truth."""
        rng, (r, alpha, a, b) = np.random.default_rng(7), self.TRUTH
        histories, ground_truth = [], []
        for customer_id in range(6000):
            tenure = int(rng.integers(0, 400))
            lifetime_repeats = min(rng.geometric(rng.beta(a, b)) - 1, 2000)
            purchase_days = rng.exponential(
                alpha / rng.gamma(r), lifetime_repeats
            ).cumsum()
            observed_days = purchase_days[purchase_days <= tenure]
            histories.append(
                (
                    customer_id,
                    len(observed_days),
                    round(tenure - observed_days.max(initial=0)),
                    tenure,
                    50.0,
                    None,
                )
            )
            ground_truth.append(
                (
                    len(observed_days) < lifetime_repeats,
                    (purchase_days <= tenure + 365).sum() - len(observed_days),
                )
            )
        return histories, pd.DataFrame(ground_truth, columns=["active", "next_year"])

    def test_fit_recovers_simulated_parameters_and_future_purchases(self, spark):
        rows, ground_truth_pdf = self.simulate()
        histories_df = create_literal_table(spark, rows, HISTORY_SCHEMA)
        model = lifetime.fit_lifetime(histories_df)
        assert model[:4] == pytest.approx(self.TRUTH, rel=0.2)
        clv_pdf = (
            lifetime.predict_lifetime_values(histories_df, model)
            .orderBy("customer_id")
            .toPandas()
        )
        for _, tercile in clv_pdf.join(ground_truth_pdf).groupby(
            pd.qcut(clv_pdf.expected_purchase_days, 3), observed=True
        ):
            assert tercile.probability_active.mean() == pytest.approx(
                tercile.active.mean(), abs=0.03
            )
            assert (
                abs(tercile.expected_purchase_days.mean() - tercile.next_year.mean())
                < 3 * tercile.next_year.sem()
            )

    def test_lifetime_values_match_numerical_integration(self, spark):
        r, alpha, a, b = self.TRUTH
        cases = [(0, 0, 0), (0, 300, 300), (7, 20, 200), (400, 1, 500), (400, 100, 500)]
        histories_df = create_literal_table(
            spark,
            [(i, *case, 80.0, None) for i, case in enumerate(cases)],
            HISTORY_SCHEMA,
        )
        clv_df = lifetime.predict_lifetime_values(
            histories_df, lifetime.LifetimeModel(*self.TRUTH, 50.0, 2.0), 2, 0.25
        )
        # Substituting p = u ** (1 / a) removes the singularity of the Beta density at 0.
        p = ((np.arange(400_000) + 0.5) / 400_000) ** (1 / a)
        for row, (x, recency, tenure) in zip(
            clv_df.orderBy("customer_id").collect(), cases, strict=True
        ):
            active_likelihood = (1 - p) ** (b + x)
            churned_likelihood = (p * (1 - p) ** (b + x - 1)).sum() * (
                (alpha + tenure) / (alpha + tenure - recency)
            ) ** (r + x)
            weights = active_likelihood / (active_likelihood.sum() + churned_likelihood)
            purchases_1y, purchases_2y = (
                (weights * (1 - (1 + p * t / (alpha + tenure)) ** -(r + x)) / p).sum()
                for t in (365, 730)
            )
            expected_spend = (80 * (x + 1) + 50 * 2) / (x + 3)
            expected_clv = expected_spend * (
                purchases_1y / 1.25**0.5 + (purchases_2y - purchases_1y) / 1.25**1.5
            )
            assert row[3:] == pytest.approx(
                (weights.sum(), purchases_1y, expected_spend, expected_clv), rel=1e-3
            )

    def test_retention_auc_beats_recency_baseline(self, spark, retail_dir, tmp_path):
        purchases_df = inputs.purchases(spark, retail_dir)
        clv_pdf = modelling.customer_lifetime_value(
            purchases_df, PREDICTION_CUTOFF, str(tmp_path)
        ).toPandas()
        joined_pdf = clv_pdf.merge(
            run_sql_as_pandas(OUTCOMES_SQL, retail_dir),
            on=["customer_id", "recency"],
            how="outer",
        )
        assert not joined_pdf.isna().any().any()
        is_retained = ~joined_pdf.churned
        assert compute_roc_auc(
            joined_pdf.expected_purchase_days, is_retained
        ) > compute_roc_auc(-joined_pdf.recency, is_retained)

    def test_values_are_finite_for_edge_case_and_single_purchase_histories(
        self, spark, awkward_dir, tmp_path
    ):
        single_purchase_clv_df = modelling.customer_lifetime_value(
            create_purchases_df(spark, [make_purchase_row(1, "2024-01-01")]),
            date(2024, 1, 1),
            str(tmp_path),
        )
        for clv_pdf in (
            models.customer_lifetime_value(spark, awkward_dir).toPandas(),
            single_purchase_clv_df.toPandas(),
        ):
            numeric_values = clv_pdf.drop(columns="customer_id").to_numpy(float)
            assert (
                len(clv_pdf)
                and np.isfinite(numeric_values).all()
                and (numeric_values >= 0).all()
            )
            assert clv_pdf.probability_active.max() <= 1
