import math
from collections import Counter, defaultdict
from hashlib import md5
from statistics import mean, median

import numpy as np
import pytest

from shelfline.plans.learning import outlets, queries, sales_factors
from shelfline.plans.learning.sales_model import SalesModel
from shelfline.sources.store import open_store
from shelfline.sql_statements import statement
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    data_dir,
    make_input_df,
    listing,
    collect_records,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

OBSERVED_SALES_SQL = """
    SELECT item_identifier AS item, outlet_identifier AS outlet, item_outlet_sales AS sales FROM sales_history
    WHERE item IS NOT NULL AND outlet IS NOT NULL AND isfinite(sales)
"""


def is_held_out(item, outlet):
    return md5(f"{item}|{outlet}".encode()).hexdigest()[0] in "012"


def most_common_value(values):
    return min(
        Counter(values).items(), key=lambda entry: (-entry[1], entry[0]), default=[None]
    )[0]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return data_dir("sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=13)
    )


def test_regression_recovers_coefficients_and_returns_null_for_collinear_features(
    spark,
):
    rows = [
        listing(
            outlet_type=outlet_type,
            item_mrp=price,
            item_visibility=visibility,
            item_outlet_sales=7 + 3 * price - 2 * visibility,
        )
        for price in map(float, range(1, 11))
        for outlet_type, visibility in (("exact", price**2), ("collinear", price / 10))
    ]
    assert collect_sorted_tuples(
        sales_factors.sales_regression(make_input_df(spark, rows, "sales_history"))
    ) == [
        ("collinear", 10, None, None, None, None),
        ("exact", 10, *map(pytest.approx, (7, 3, -2, 1))),
    ]


def test_item_and_outlet_effects_match_closed_form_ridge_solution(spark, folder):
    rows = run_sql(OBSERVED_SALES_SQL + " AND sales > 0", folder).to_pylist()
    counts = Counter(
        (entity, row[entity]) for row in rows for entity in ("item", "outlet")
    )
    entity_index = {entity: i for i, entity in enumerate(counts)}
    mean_log_sales = mean(math.log(row["sales"]) for row in rows)
    matrix = 5 * np.eye(len(entity_index))
    target = np.zeros(len(entity_index))
    for row in rows:
        indices = [
            entity_index["item", row["item"]],
            entity_index["outlet", row["outlet"]],
        ]
        matrix[np.ix_(indices, indices)] += 1
        target[indices] += math.log(row["sales"]) - mean_log_sales
    expected_effects = np.linalg.solve(matrix, target)

    result = collect_sorted_tuples(queries.item_outlet_effects(spark, folder))
    assert {(entity, entity_id): metrics for entity, entity_id, *metrics in result} == {
        entity: [
            count,
            pytest.approx(expected_effects[entity_index[entity]], abs=0.001),
        ]
        for entity, count in counts.items()
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sales_predictions_beat_median_baseline_on_holdout(spark, tmp_path, scale):
    folder = data_dir(scale)
    result = collect_sorted_tuples(
        queries.predict_listing_sales(spark, folder, str(tmp_path))
    )
    assert all(
        held_out == is_held_out(item, outlet) for item, outlet, held_out, _ in result
    )
    predicted = {
        (item, outlet): sales for item, outlet, held_out, sales in result if held_out
    }
    observed = [
        ((row["item"], row["outlet"]), row["sales"])
        for row in run_sql(OBSERVED_SALES_SQL, folder).to_pylist()
    ]
    training_median = median(sales for key, sales in observed if not is_held_out(*key))
    holdout = [(predicted[key], sales) for key, sales in observed if key in predicted]

    mae = mean(abs(prediction - sales) for prediction, sales in holdout)
    assert len(holdout) >= 500
    assert mae <= 0.72 * mean(abs(training_median - sales) for _, sales in holdout)
    holdout_error_df = open_store(spark, str(tmp_path), "predictions").read(
        "holdout_error"
    )
    assert collect_sorted_tuples(holdout_error_df) == [
        (len(holdout), pytest.approx(mae))
    ]


def test_saved_model_scores_all_listings_without_holdout_leakage(spark, store):
    tables = generate_edge_case_tables(seed=14)
    catalogue_df = make_input_df(spark, tables["raw_sales"])
    perturbed_history = [
        (
            row | {"item_outlet_sales": 1e6}
            if is_held_out(row["item_identifier"], row["outlet_identifier"])
            else row
        )
        for row in tables["sales_history"]
    ]
    predictions_df = SalesModel.fit(
        make_input_df(spark, tables["sales_history"], "sales_history"), store
    ).predict(catalogue_df)
    SalesModel.fit(make_input_df(spark, perturbed_history, "sales_history"), store)
    assert_same_rows(
        SalesModel.load(store.snapshot()).predict(catalogue_df), predictions_df
    )
    listing_keys_df = (
        catalogue_df.select("item_identifier", "outlet_identifier").dropna().distinct()
    )
    assert_same_rows(predictions_df.select(*listing_keys_df.columns), listing_keys_df)
    assert all(
        0 <= row["predicted_sales"] < math.inf
        for row in collect_records(predictions_df)
    )


@pytest.mark.parametrize(
    ("sales", "estimate"), [([], 0), ([0.0, -5.0], 0), ([40.0], 40)]
)
def test_model_handles_empty_or_minimal_training_data(spark, store, sales, estimate):
    item = next(
        item for item in ("I1", "I2", "I3", "I4") if not is_held_out(item, "O1")
    )
    history_df = make_input_df(
        spark,
        [listing(item, item_outlet_sales=amount) for amount in sales],
        "sales_history",
    )
    predictions_df = SalesModel.fit(history_df, store).predict(
        make_input_df(spark, [listing("unseen", item_mrp=None)])
    )
    assert predictions_df.first().predicted_sales == pytest.approx(estimate)


def test_size_predictions_beat_outlet_type_mode_baseline(spark):
    folder = data_dir("sf0.1")
    result = collect_by_key(
        queries.predict_outlet_size(spark, folder), "outlet_identifier"
    )
    outlet_rows = run_sql(
        """
        SELECT outlet_identifier AS outlet, list(outlet_type) AS formats, list(outlet_size) AS sizes
        FROM raw_sales WHERE outlet IS NOT NULL GROUP BY outlet
    """,
        folder,
    ).to_pylist()
    training_sizes_by_type = defaultdict(list)
    holdout = []
    for row in outlet_rows:
        size = most_common_value(
            size for size in row["sizes"] if size in ("Small", "Medium", "High")
        )
        outlet_type = most_common_value(
            name for name in row["formats"] if name is not None
        )
        held_out = md5(row["outlet"].encode()).hexdigest()[0] in "0123"
        prediction = result.pop(row["outlet"])
        assert (prediction["known_size"], prediction["held_out"]) == (size, held_out)
        if size and held_out:
            holdout.append((outlet_type, size, prediction["predicted_size"]))
        elif size:
            training_sizes_by_type[outlet_type].append(size)

    all_training_sizes = [
        size for sizes in training_sizes_by_type.values() for size in sizes
    ]
    baseline_errors = sum(
        most_common_value(training_sizes_by_type[name] or all_training_sizes) != size
        for name, size, _ in holdout
    )
    assert not result and len(holdout) >= 50
    assert (
        sum(size != predicted for _, size, predicted in holdout)
        <= 2 / 3 * baseline_errors
    )


@pytest.mark.parametrize(("training_outlets", "predicted"), [(0, None), (1, "Medium")])
def test_size_predictions_use_only_training_outlets(spark, training_outlets, predicted):
    outlet_ids = sorted(
        (f"O{i}" for i in range(40)),
        key=lambda outlet_id: md5(outlet_id.encode()).hexdigest(),
    )
    rows = [
        listing(outlet=outlet_id, outlet_size="High") for outlet_id in outlet_ids[:3]
    ]
    rows += [listing(outlet=outlet_ids[-1], outlet_size="Medium")] * training_outlets
    rows += [
        listing(None, outlet_ids[-2], outlet_size="NaN", outlet_type=None),
        listing(outlet=None),
    ]
    result = collect_sorted_tuples(
        outlets.predict_outlet_size(make_input_df(spark, rows)), "predicted_size"
    )
    assert result == [(predicted,)] * (4 + training_outlets)
