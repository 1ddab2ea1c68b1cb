import pytest
from pyspark.sql import functions as F
from quarry.plans import tables as plans
from quarry.sources import jdbc
from tests.helpers import rows, sql_rows


def test_stride_and_predicates_of_the_copy_read():
    n, edges = jdbc.stride_bounds(1, 5_000_000, 4)
    assert n == 4 and edges == [1_250_001, 2_500_001, 3_750_001]
    assert jdbc.split_predicates("id", 1, 5_000_000, 4) == [
        "id < 1250001 or id is null",
        "id >= 1250001 AND id < 2500001",
        "id >= 2500001 AND id < 3750001",
        "id >= 3750001",
    ]
    assert jdbc.stride_bounds(0, 2, 4)[0] == 2
    with pytest.raises(ValueError):
        jdbc.stride_bounds(5, 1, 4)


def test_split_of_puts_every_row_in_exactly_one_split(spark):
    ids = [None, -5, 0, 1, 1_250_000, 1_250_001, 2_500_000, 2_500_001, 3_750_001, 10**12]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [r.s for r in df.select(jdbc.split_of(F.col("id"), 1, 5_000_000, 4).alias("s")).collect()]
    assert got == [0, 0, 0, 0, 0, 1, 1, 2, 3, 3]
    balance = {r.split: r.n_rows for r in jdbc.split_balance(df, "id", 1, 5_000_000, 4).collect()}
    assert balance == {0: 5, 1: 2, 2: 1, 3: 2}
    empty = {r.split: r.n_rows for r in jdbc.split_balance(df.where("id = 0"), "id", 1, 5_000_000, 4).collect()}
    assert empty == {0: 1, 1: 0, 2: 0, 3: 0}


def test_copy_onto_itself_is_refused(spark):
    with pytest.raises(ValueError, match="onto itself"):
        jdbc.jdbc_table_copy(spark, "jdbc:example://db", "t", " T ", "id", 1, 10, 2)


@pytest.mark.parametrize("name", ["jdbc_partition_balance", "jdbc_filter_equals"])
def test_table_queries_match_reference_sql(spark, sf001, name):
    assert rows(getattr(plans, name)(spark, sf001)) == sql_rows(sf001, getattr(plans, name.upper() + "_SQL"))


def test_limit_query_takes_min_of_n_and_rows(spark, sf001):
    assert plans.limit_rows(spark, sf001).count() == min(10_000, spark.read.parquet(f"{sf001}/source_rows.parquet").count())


@pytest.mark.parametrize("call", ["partitioned", "query", "overwrite", "append", "copy"])
def test_jdbc_calls_reach_the_jdbc_source(spark, call):
    """Without a database these only show each call hands its URL to Spark's JDBC source."""
    url = "jdbc:nosuchdb://host/db"
    df = spark.range(3).selectExpr("id", "cast(id as string) AS test1")
    calls = {
        "partitioned": lambda: jdbc.scan_jdbc_partitioned(spark, url, "t", "id", 1, 5_000_000, 4),
        "query": lambda: jdbc.scan_jdbc_query(spark, url, "select test1, test2, test3 from t"),
        "overwrite": lambda: jdbc.sink_jdbc_overwrite(df, url, "t", truncate=True),
        "append": lambda: jdbc.sink_jdbc_append(df, url, "t", ["test1"], batch_size=500),
        "copy": lambda: jdbc.jdbc_table_copy(spark, url, "source", "target", "id", 1, 5_000_000, 4),
    }
    with pytest.raises(Exception, match="No suitable driver"):
        calls[call]()
