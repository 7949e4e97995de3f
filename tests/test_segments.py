from __future__ import annotations

import math

import numpy as np
import pytest

from holdfast.functions.special import correlation_p_value
from holdfast.operators import dependence, segments
from holdfast.queries import inputs, segments_sql
from holdfast.queries import segments as queries
from holdfast.runtime import create_literal_df
from tests.support import assert_matches_sql, write_table

BANDS = ("Low", "Medium", "High")


def make_scores_df(spark, values, risks):
    rows = [
        (i, float(value), float(risk))
        for i, (value, risk) in enumerate(zip(values, risks, strict=True))
    ]
    return create_literal_df(
        spark, rows, "customer_id bigint, clv_12m double, p_churn double"
    )


def compute_chi_square(spark, counts):
    rows = [
        (BANDS[row], BANDS[column])
        for (row, column), n in np.ndenumerate(counts)
        for _ in range(n)
    ]
    banded_df = create_literal_df(
        spark, rows, "clv_tercile string, risk_tercile string"
    )
    return dependence.chi_square_test(
        dependence.build_band_contingency_table(banded_df, BANDS)
    ).first()


def test_tied_values_share_a_band_even_if_another_is_left_empty(spark):
    banded_rows = sorted(
        segments.with_bands(
            make_scores_df(spark, [1, 2, 2, 2, 3, 4], [0.5] * 6), BANDS
        ).collect()
    )
    assert [row.clv_tercile for row in banded_rows] == ["Low"] * 4 + ["High"] * 2
    assert {row.risk_tercile for row in banded_rows} == {"Low"}


def test_supports_any_band_count_without_playbook(spark):
    banded_df = segments.with_bands(make_scores_df(spark, range(8), range(8)), "abcd")
    summary = (
        segments.segment_summary(banded_df, None)
        .orderBy(*segments.segment_order("abcd"))
        .collect()
    )
    assert [
        (row.clv_tercile, row.n_customers, row.recommended_action) for row in summary
    ] == [(band, 2, "Review manually") for band in "abcd"]


def test_chi_square_matches_known_values(spark):
    strong_association = compute_chi_square(
        spark, [[2, 390, 1255], [286, 1000, 361], [1359, 279, 9]]
    )
    assert tuple(strong_association) == (
        4941,
        pytest.approx(3931.359443),
        4,
        0,
        "< 0.001",
    )
    two_by_two = compute_chi_square(spark, [[12, 0, 5], [0, 0, 0], [0, 0, 3]])
    yates_statistic = 20 * (12 * 3 - 20 / 2) ** 2 / (17 * 3 * 12 * 8)
    assert two_by_two[:4] == pytest.approx(
        (20, yates_statistic, 1, math.erfc(math.sqrt(yates_statistic / 2)))
    )
    assert two_by_two.p_text == "= 0.097"
    assert tuple(compute_chi_square(spark, [[4, 5, 6]])) == (15, 0, 0, 1, "= 1.000")


@pytest.mark.parametrize(
    "name", ["segment_chi_square", "segment_contingency", "value_risk_density"]
)
@pytest.mark.parametrize(
    "risks",
    [[0.5] * 9, [0.1, 0.9, 0.1, 0.1, 0.1] + [0.9] * 4],
    ids=["constant", "two values"],
)
def test_degenerate_distributions_match_sql(spark, tmp_path, name, risks):
    write_table(
        tmp_path,
        "customer_values",
        [(i, 1.0, 1.0, 1.0, 0.5 if i < 5 else 70.0) for i in range(9)],
    )
    write_table(
        tmp_path,
        "risk_scores",
        [(i, risk, "test", 0.0, 0.0) for i, risk in enumerate(risks)],
    )
    assert_matches_sql(
        getattr(queries, name)(spark, str(tmp_path)),
        getattr(segments_sql, name.upper()),
        tmp_path,
    )


@pytest.mark.parametrize(
    ("values", "risks", "expected"),
    [
        ([], [], (0, None, None, None)),
        ([1, 2], [1, 2], (2, None, None, None)),
        ([1, 2, 3], [7, 7, 7], (3, None, None, None)),
        ([1, 2, 30], [9, 5, 4], (3, -1, 0, "< 0.001")),
        (
            [1, 2, 3, 4],
            [1, 3, 2, 4],
            (4, pytest.approx(0.8), pytest.approx(0.2), "= 0.200"),
        ),
    ],
)
def test_rank_correlation_on_small_inputs(spark, values, risks, expected):
    assert (
        tuple(
            dependence.value_risk_correlation(
                make_scores_df(spark, values, risks)
            ).first()
        )
        == expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_rank_correlations_match_pandas(spark, request, many_slices, folder):
    data_dir = request.getfixturevalue(folder)
    customers_pdf = inputs.load_scored_customers(
        spark, data_dir, *dependence.PURCHASE_BEHAVIOUR_COLUMNS
    ).toPandas()
    expected = customers_pdf.rank().corr()
    overall = queries.value_risk_spearman(spark, data_dir).first()
    assert (overall.n_customers, overall.spearman_r) == pytest.approx(
        (len(customers_pdf), expected.clv_12m.p_churn)
    )
    rows = queries.habit_correlations(spark, data_dir).collect()
    assert len(rows) == 4
    for target, behaviour, *actual in rows:
        r = expected[target][behaviour]
        expected_stats = (
            (None, None)
            if np.isnan(r)
            else (r, correlation_p_value(r, len(customers_pdf)))
        )
        assert actual == pytest.approx([len(customers_pdf), *expected_stats])


def test_approx_tercile_cuts_are_observed_values_within_rank_tolerance(
    spark, awkward_dir, sample_dir, empty_dir
):
    for data_dir in (awkward_dir, sample_dir):
        customers_pdf = inputs.load_scored_customers(spark, data_dir).toPandas()
        for measure, cut_no, n, cut in queries.approx_tercile_cuts(
            spark, data_dir
        ).collect():
            assert n == len(customers_pdf) and cut in set(customers_pdf[measure])
            assert (
                (customers_pdf[measure] < cut).mean() - 0.001
                <= cut_no / 3
                <= (customers_pdf[measure] <= cut).mean() + 0.001
            )
    assert [
        row[2:] for row in queries.approx_tercile_cuts(spark, empty_dir).collect()
    ] == [(0, None)] * 4
