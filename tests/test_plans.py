"""Physical-plan checks over every job that reads the stored tables."""

import inspect

import pytest

from tessera.jobs import census, films, listings, numeric, reviews, rooms

# Jobs that only read tables and return a lazy frame (writers are checked elsewhere).
READ_ONLY = [
    (mod, name) for mod in (census, films, listings, numeric, reviews, rooms)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    and name not in {"room_report_json_export", "room_report_xml_export", "room_cascade_delete",
                     "room_clustered_write", "listing_json_lines"}
]

# Queries whose output is by definition a product of their inputs.
PRODUCTS = {"film_feature_distance", "rating_category_store_grid"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", READ_ONLY, ids=[n for _, n in READ_ONLY])
def test_no_python_and_no_unbounded_product(spark, sf001, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in plan, f"{name} runs Python: {node}"
    if name not in PRODUCTS:
        assert "CartesianProduct" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = films.top_actors_in_category(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(category_id), EqualTo(category_id,3)" in text
    assert "ReadSchema: struct<film_id:bigint,category_id:bigint>" in text


def test_rank_cutoff_uses_bounded_top_k(spark, sf001):
    text = _plan(films.top_actors_in_category(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "Window" not in text


def test_hot_group_sequences_are_range_partitioned(spark, sf001):
    text = _plan(reviews.thumbs_max_after_zero(spark, sf001))
    assert "rangepartitioning(app_id" in text
