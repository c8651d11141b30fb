"""Business rule validation for sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnan, lit, trim, when

TOTAL_TOLERANCE = 0.01


def with_validation_errors(sales: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the rules a sale violates, or an empty string if it is valid."""
    amount_diff = F.abs(
        col("total_amount") - col("product_price") * col("product_quantity")
    )
    violations = {
        "missing_id": coalesce(trim("transaction_id"), lit("")) == "",
        "missing_time": col("transaction_date").isNull(),
        "bad_price": _is_not_positive("product_price"),
        "bad_quantity": _is_not_positive("product_quantity"),
        "bad_total": col("total_amount").isNull() | (amount_diff > TOTAL_TOLERANCE),
    }
    return sales.withColumn(
        "reasons",
        concat_ws(
            ",", *(when(condition, name) for name, condition in violations.items())
        ),
    )


def route_sales(sales: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid sales to a new clean table and invalid sales, with their reasons, to a new quarantine table."""
    validated = with_validation_errors(sales)
    validated.filter(col("reasons") == "").drop("reasons").write.parquet(clean_path)
    validated.filter(col("reasons") != "").write.parquet(quarantine_path)


def _is_not_positive(col_name: str) -> Column:
    return col(col_name).isNull() | isnan(col_name) | (col(col_name) <= 0)
