"""Tests for every query's output schema, parity with its SQL spec (if any), and physical plan scalability."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

import tillbook
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    run_sql,
)
from tillbook.specs import spec_names, sql_spec


def _is_query(member) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


# Exclude the corpus operators, which read different tables and are tested separately.
_MODULES = [
    path
    for path in Path(tillbook.__file__).parent.glob("*/[a-z]*.py")
    if path.parent.name != "llm"
]
QUERIES = {
    name: query
    for path in _MODULES
    for name, query in inspect.getmembers(
        import_module(f"tillbook.{path.parent.name}.{path.stem}"), _is_query
    )
}
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)

# Matches Python UDFs, Cartesian and nested loop joins, and unpartitioned windows (except over the category table).
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"EvalPython|InPandas|CartesianProduct|BroadcastNestedLoopJoin"
    r"|Window (?!.*pct_devolucion).*\n(?:.*(?:Sort|WindowGroupLimit) .*\n)*.*Exchange SinglePartition"
)


def _check_plan_scalability(df: DataFrame) -> DataFrame:
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
    return df


def _run(session, name: str, data_dir: str) -> tuple[str, list[dict]]:
    result = _check_plan_scalability(QUERIES[name](session, data_dir))
    return result.schema.simpleString(), collect_dicts(result)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield futures for the selected queries, run concurrently because small jobs leave most cores idle.

    Also check the physical plan of every intermediate table that a query writes.
    """
    data_dir = request.getfixturevalue(folder)
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    if folder == "awkward_dir":
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)

    def check_plan_and_write(writer, *args, **kwargs):
        _check_plan_scalability(writer._df)
        original_write(writer, *args, **kwargs)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["folder"] == folder]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {name: pool.submit(_run, session, name, data_dir) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query(request, results, folder, name):
    actual_schema, actual_rows = results[name].result()
    assert actual_schema == StructType.fromDDL(EXPECTED_COLUMNS[name]).simpleString()
    if name in spec_names():
        assert_same_rows(
            actual_rows, run_sql(request.getfixturevalue(folder), sql_spec(name))
        )


def test_plan_check_detects_unpartitioned_window_and_cross_join(spark):
    numbers = spark.range(0, 10, 1, 2)
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(numbers.selectExpr("rank() OVER (ORDER BY id % 3)"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(numbers.crossJoin(numbers)))
