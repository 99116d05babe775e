import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow as pa
import pytest

from axlework import limits
from axlework.session import build_session

# Low enough that a few hundred rows trigger the distributed plans meant for oversized groups.
TIGHT_LIMITS = {
    limits.WINDOW_ROWS: 40,
    limits.BROADCAST_ROWS: 3,
    limits.BOXES_PER_GROUP: 12,
    limits.POINTS_PER_GROUP: 150,
    limits.VERTICES_PER_GROUP: 8,
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Jobs on tables this small finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("axlework-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def tight_limits(spark):
    for limit, value in TIGHT_LIMITS.items():
        spark.conf.set(limit.key, str(value))
    yield
    for limit in TIGHT_LIMITS:
        spark.conf.unset(limit.key)


@pytest.fixture
def largest_batch(spark):
    """Reset the Arrow batch size limit and return a function that measures the largest batch of wide rows in bytes."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    wide_df = spark.range(1_000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS content"
    )

    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return lambda: max(
        row.size
        for row in wide_df.mapInArrow(measure_batch_sizes, "size bigint").collect()
    )


@pytest.fixture(params=["simple_plan", "distributed_plan"])
def both_plans(request):
    if request.param == "distributed_plan":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def case_outcomes():
    return {}


@pytest.fixture
def side_by_side(request, case_outcomes):
    """Return a function that runs ``run_case`` concurrently for all selected cases and returns this case's result.

    Jobs on small tables spend most of their time in query planning, so several can share the available cores.
    """

    def get_result(run_case):
        if request.node.nodeid not in case_outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(5) as pool:
                case_outcomes.update(
                    {
                        case.nodeid: pool.submit(run_case, **case.callspec.params)
                        for case in cases
                    }
                )
        return case_outcomes.pop(request.node.nodeid).result()

    return get_result
