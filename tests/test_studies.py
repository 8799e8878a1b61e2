"""Tests for studies that cannot be expressed in SQL."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from metricmill.operators.masking import generate_mask_matrix
from metricmill.operators.reshape import create_literal_df
from metricmill.plans.studies import bank
from metricmill.plans.studies.drilling import MEASUREMENTS, rank_regions
from metricmill.plans.studies.games import compare_sales_by_trait
from metricmill.sources.schemas import BANK_CUSTOMERS, WELL_SITES
from metricmill.sources.tables import read_table
from tests import brute_force
from tests.compare import collect_rows, read_stored_rows
from tests.tables import frame


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_regions_are_ranked_by_predicted_reserves_of_top_sites(
    spark, request, tables, output
):
    data_dir = request.getfixturevalue(tables)
    regions = rank_regions(read_table(spark, data_dir, WELL_SITES), output).orderBy(
        "place"
    )

    sites = pd.read_parquet(WELL_SITES.path(data_dir))
    valid_sites = sites[np.isfinite(sites[list(MEASUREMENTS)]).all(axis=1)]
    expected, selected_ids = [], set()
    for name, region in valid_sites.groupby("oil_region"):
        design = np.column_stack([np.ones(len(region)), region[list(MEASUREMENTS)]])
        is_drilled = np.isfinite(region["reserves"].to_numpy())
        rmse = total_reserves = None
        if is_drilled.sum() >= 5:
            fitted = (
                design
                @ np.linalg.lstsq(design[is_drilled], region["reserves"][is_drilled])[0]
            )
            rmse = np.sqrt(np.mean((fitted - region["reserves"])[is_drilled] ** 2))
            top_sites = pd.Series(fitted, region["site_id"])[~is_drilled].nlargest(50)
            total_reserves = top_sites.sum()
            selected_ids = selected_ids | set(top_sites.index)
        expected.append(
            (name, is_drilled.sum(), (~is_drilled).sum(), rmse, total_reserves)
        )
    expected.sort(key=lambda row: (math.inf if row[4] is None else -row[4], row[0]))

    actual = list(map(tuple, regions.collect()))
    assert actual == [
        pytest.approx((*row, rank)) for rank, row in enumerate(expected, 1)
    ]
    assert {
        row["site_id"] for row in read_stored_rows(output, "chosen_sites")
    } == selected_ids


def test_masking_drops_original_columns_and_is_reversible(spark, awkward_dir, tmp_path):
    customers = read_table(spark, awkward_dir, BANK_CUSTOMERS)
    table_path = tmp_path / "masked"
    key_path = tmp_path / "key"
    masked = bank.mask_customers(
        customers, generate_mask_matrix(4, seed=7), table_path, key_path
    )
    stored_columns = list(read_stored_rows(tmp_path, "masked")[0])
    assert stored_columns == ["customer_id", "is_masked", *bank.MASKED_COLUMNS]

    is_masked_by_id = dict(masked.select("customer_id", "is_masked").collect())
    restored = {
        row[0]: row[1:]
        for row in bank.unmask_customers(spark, table_path, key_path).collect()
    }
    assert set(is_masked_by_id.values()) == {True, False}
    for customer_id, *values in customers.select(
        "customer_id", *bank.PERSONAL_COLUMNS
    ).collect():
        is_complete = all(
            value is not None and math.isfinite(value) for value in values
        )
        assert is_masked_by_id[customer_id] == is_complete
        assert restored[customer_id] == pytest.approx(
            values if is_complete else [None] * 4, abs=1e-9
        )


@pytest.mark.parametrize(
    ("matrix", "key", "complaint"),
    [
        (np.arange(1.0, 17).reshape(4, 4), "key", "not invertible"),
        (np.eye(4), "key", "zero entry"),
        (np.ones((4, 3)), "key", "4 by 4"),
        (generate_mask_matrix(4, seed=0), "masked/key", "apart"),
    ],
)
def test_invalid_mask_matrix_or_key_path_is_rejected(
    spark, output, matrix, key, complaint
):
    customers = frame(spark, BANK_CUSTOMERS)
    with pytest.raises(ValueError, match=complaint):
        bank.mask_customers(customers, matrix, f"{output}/masked", f"{output}/{key}")
    assert not Path(output).exists()


def test_genre_effect_is_significant_only_in_market_with_lift(spark):
    genres = {title: ["racing", "puzzle", None][title % 3] for title in range(60)}
    revenue = {
        (title, market): 100.0
        + title % 5
        + 50 * (market == "north" and genre == "racing")
        for title, genre in genres.items()
        for market in ("north", "south")
    }
    sales = [(*key, amount / 2) for key, amount in revenue.items() for _ in range(2)]
    sales += [
        (0, "south", math.nan),
        (0, None, 5.0),
        (None, "south", 5.0),
        (99, "south", 5.0),
    ]
    result = compare_sales_by_trait(
        create_literal_df(spark, genres.items(), "title_id int, genre string"),
        create_literal_df(spark, sales, "title_id int, market string, revenue double"),
        ["genre"],
    )
    rows = {(row["market"], row["trait_value"]): row for row in collect_rows(result)}

    assert len(rows) == 6 and rows["north", "racing"]["place"] == 1
    for (market, genre), row in rows.items():
        in_genre, others = (
            [
                revenue[title, market]
                for title in genres
                if (genres[title] == genre) == is_match
            ]
            for is_match in (True, False)
        )
        assert row["lift"] == pytest.approx(
            np.mean(in_genre) / np.mean(in_genre + others)
        )
        assert row["p_value"] == pytest.approx(
            brute_force.welch(in_genre, others)[1], abs=0, rel=1e-6
        )
        assert row["stands_out"] == (market == "north")
