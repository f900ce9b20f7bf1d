"""Key validation and dimension loads for the business tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.dimension import DimensionSpec
from tablesync.operators.keys import find_key_violations, last_per_key
from tablesync.plans.business.loads import merge_into_dimension
from tablesync.sources.store import TableStore
from tablesync.sources.tables import read_table

CUSTOMER_PRIORITY = DimensionSpec(
    surrogate_key="customer_sk",
    keys=["o_custkey"],
    attributes=["o_orderpriority", "o_orderstatus"],
    versioned=["o_orderpriority"],
)


def merge_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item keys that would fail a merge: null, duplicate or conflicting."""
    return find_key_violations(
        read_table(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


def any_table_history(
    spark: SparkSession, data_dir: str, spec: DimensionSpec = CUSTOMER_PRIORITY
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's order priority, one load per order date."""
    store = TableStore.temporary(spark)
    load_keys = [*spec.keys, "order_date"]
    source = (
        read_table(spark, data_dir, "orders")
        .withColumn("order_date", F.to_date("o_orderdate"))
        .select(*load_keys, "o_orderkey", *spec.attributes)
        .dropna(subset=load_keys)
        .transform(last_per_key, load_keys, ["o_orderkey"])
    )
    merge_into_dimension(store, "history", source, spec, F.col("order_date"))
    validity_cols = ["row_effective_date", "row_expiration_date", "row_is_current"]
    return store.read("history").select(
        spec.surrogate_key, *spec.keys, *validity_cols, *spec.attributes
    )
