"""Equal-width histograms."""

from pyspark.sql import DataFrame

from marketmill.functions.sql import Sql, named
from marketmill.operators.frames import fill_null_counts, create_empty_df

HISTOGRAM_SCHEMA = (
    "bin_number int, lower_edge double, upper_edge double, frequency bigint"
)


def histogram(df: DataFrame, int_expr: Sql, num_bins: int) -> DataFrame:
    """Count non-null values in `num_bins` equal-width bins from the minimum to the maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. Integer arithmetic ensures that
    values exactly on an edge are binned correctly. Constant input yields one bin; empty or all-null input yields none.
    """
    values_df = df.select(*named(value=int_expr))
    min_value, max_value = values_df.selectExpr("min(value)", "max(value)").first()
    if min_value is None:
        return create_empty_df(df.sparkSession, HISTOGRAM_SCHEMA)
    span = max_value - min_value
    num_bins = num_bins if span else 1
    bin_number = f"IF(value = {max_value}L, {num_bins}, (value - {min_value}L) * {num_bins} div {span or 1}L + 1)"
    bin_counts = values_df.groupBy(*named(bin_number=f"CAST({bin_number} AS int)")).agg(
        *named(frequency="count(*)")
    )
    bin_edges = df.sparkSession.range(0, num_bins, 1, 1).select(
        *named(
            bin_number="CAST(id + 1 AS int)",
            lower_edge=f"{min_value}L + id * {span}L / {num_bins}",
            upper_edge=f"{min_value}L + (id + 1) * {span}L / {num_bins}",
        )
    )
    return fill_null_counts(
        bin_edges.join(bin_counts, "bin_number", "left"), ["frequency"]
    )
