"""Tests that compare sampled and sketch-based estimates with exact results."""

import numpy as np
import pandas as pd
import pytest

from patronage.operators import panels, scoring
from patronage.queries import dashboard, inputs, models, purchases, sql
from patronage.rules import MEASURES
from tests.comparison import run_sql, run_sql_as_pandas
from tests.rows import get_column_values, create_export_df

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["retail", "awkward"], indirect=True
)


@parametrize_datasets
@pytest.mark.parametrize(
    ("query", "size", "label"),
    [
        (dashboard.sample_recency_monetary, 500, "customer_segment"),
        (dashboard.sample_recency_frequency, 600, "anomaly_flag"),
    ],
)
def test_sample_is_uniform_and_preserves_rows(spark, data_dir, query, size, label):
    sample_df = query(spark, data_dir)
    _, population = run_sql(
        f"{sql.WITH_VIEW} SELECT {', '.join(sample_df.columns)} FROM shown ORDER BY row_index",
        data_dir,
    )
    sample = sorted(map(tuple, sample_df.collect()))
    assert len(sample) == len(set(sample)) == min(size, len(population)) and set(
        sample
    ) <= set(population)

    sample, population = (
        pd.DataFrame(rows, columns=sample_df.columns) for rows in (sample, population)
    )
    label_shares = [
        pdf[label].value_counts(normalize=True) for pdf in (sample, population)
    ]
    assert label_shares[0].sub(label_shares[1], fill_value=0).abs().max() < 0.1
    percentile_ranks = np.searchsorted(population.row_index, sample.row_index) / len(
        population
    )
    assert np.abs(percentile_ranks - np.arange(len(sample)) / len(sample)).max() < 0.1


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    view_df = inputs.view(spark, awkward_dir)
    sample = panels.sample_rows(view_df, 20, seed=1).collect()
    assert panels.sample_rows(view_df.repartition(7), 20, seed=1).collect() == sample
    assert panels.sample_rows(view_df, 20, seed=2).collect() != sample


@parametrize_datasets
def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    view_pdf = run_sql_as_pandas(f"{sql.WITH_VIEW} FROM shown", data_dir)
    stats_rows = dashboard.describe_measures_approx(spark, data_dir).collect()
    assert (
        len({row[:2] for row in stats_rows})
        == len(stats_rows)
        == 3 * (view_pdf.country.nunique() + 1)
    )
    for row in stats_rows:
        values = (
            view_pdf
            if row.country is None
            else view_pdf[view_pdf.country == row.country]
        )[row.measure]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.min_value <= row.p25 <= row.p50 <= row.p75 <= row.max_value
        for p, estimate in (0.25, row.p25), (0.5, row.p50), (0.75, row.p75):
            assert (values < estimate).mean() <= p + 0.01 and (
                values <= estimate
            ).mean() >= p - 0.01


@parametrize_datasets
def test_approx_scores_are_monotonic_and_within_one_percent_rank_error(spark, data_dir):
    cleaned_pdf = run_sql_as_pandas(
        f"{sql.WITH_ENRICHED} FROM cleaned ORDER BY row_index", data_dir
    )
    scored_pdf = (
        models.quintile_scores_approx(spark, data_dir).orderBy("row_index").toPandas()
    )
    assert scored_pdf.row_index.tolist() == cleaned_pdf.row_index.tolist()
    for measure in MEASURES:
        sort_key = cleaned_pdf[measure] * (-1 if measure == "recency" else 1)
        score = scored_pdf[f"score_{measure[0]}"]
        assert score.isna().equals(sort_key.isna())
        sort_key = sort_key.dropna()
        score = score.dropna()
        percentile_ranks = (sort_key.rank(method="min") - 1) / len(sort_key)
        assert score.between(
            1 + np.floor(5 * (percentile_ranks - 0.01)),
            1 + np.floor(5 * (percentile_ranks + 0.01)),
        ).all()
        scores_by_value = score.groupby(sort_key)
        assert (
            scores_by_value.nunique().max() == 1
            and scores_by_value.first().is_monotonic_increasing
        )


@pytest.mark.parametrize("size", [1, 4, 35])
def test_approx_cutoffs_match_exact_cutoffs_on_small_inputs(spark, size):
    customers_df = create_export_df(
        spark, recency=list(range(size)), monetary=[float(i // 3) for i in range(size)]
    )
    assert (
        scoring.compute_approx_cutoffs(customers_df).first()
        == scoring.compute_exact_cutoffs(customers_df).first()
    )


def test_cutoffs_apply_to_unseen_customers(spark):
    cutoffs_df = scoring.compute_approx_cutoffs(
        create_export_df(spark, recency=list(range(10, 110)))
    )
    scored_df = scoring.apply_cutoffs(
        create_export_df(spark, recency=[0, 60, 500, None]),
        cutoffs_df,
        {"recency": "score"},
    )
    assert get_column_values(scored_df, "score") == [5, 3, 1, None]


@parametrize_datasets
def test_approx_distinct_buyers_are_within_five_percent(spark, data_dir):
    reference_sql = f"""WITH {sql.TRANSACTIONS_CTE}
    SELECT ['month_country', 'month', 'country', 'all'][grouping(purchase_month, country) + 1], purchase_month,
        country, count(*), count(DISTINCT customer_id)
    FROM bought GROUP BY CUBE (purchase_month, country)"""
    exact_counts = {row[:4]: row[4] for row in run_sql(reference_sql, data_dir)[1]}
    estimates = purchases.distinct_buyers_approx(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    assert {row[:4]: row.buyers for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )
