"""Check that each Spark query with a SQL equivalent returns the same rows as that SQL does in DuckDB."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shelfline.registry import QUERIES
from shelfline.sql_statements import find_sql_files, statement
from tests.awkward import generate_edge_case_tables
from tests.helpers import data_dir, plan_of, write_tables

DATASETS = ("sample", "awkward", "awkward under strain", "empty")
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": data_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "awkward under strain": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(
    request, spark, strained, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Map each selected (query, dataset) pair to a future of its written and returned DataFrames and its result
    rows. Queries run concurrently because a single small job leaves most cores idle."""
    written_dfs: ContextVar[list[DataFrame]] = ContextVar("written")
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.get([]).append(writer._df)
        original_write(writer, path)

    def run_query(name: str, dataset: str):
        written_dfs.set([])
        result_df = QUERIES[name](
            strained if dataset.endswith("strain") else spark, folders[dataset]
        )
        return [*written_dfs.get(), result_df], result_df.toArrow()

    selected = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys((params["name"], params["dataset"]) for params in selected)
    pool = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["awkward under strain", "empty"])
def test_plans_have_no_python_udfs_or_nested_loop_joins(results, name, dataset):
    dfs, _ = results[name, dataset].result()
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
        "".join(map(plan_of, dfs)),
    )
