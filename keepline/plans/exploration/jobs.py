"""Jobs that compute the data for exploratory charts from the full cleaned customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true

from keepline.operators import distributions, outliers
from keepline.operators.sampling import sample
from keepline.operators.top import get_top_n
from keepline.schemas import MEASURES
from keepline.sources.tables import read_table


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_silver")


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten customers ordered by id, so that the preview is deterministic."""
    return get_top_n(_read_customers(spark, data_dir), ["customerid"], 10, "position")


def sample_for_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of customers for scatter plots.

    Sampling uses a hash of the customer id, so customers stay in the sample when the table grows or is
    rewritten.
    """
    plot_data = _read_customers(spark, data_dir).select(
        "customerid", "monthlycharges", "totalcharges", "churn"
    )
    return sample(plot_data, "customerid", 0.1)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IQR fences for tenure and both charge columns from a quantile sketch, and count outliers.

    This is a low-cost check that takes two scans. The quartiles have a rank error of at most 0.5%,
    and the counts are exact for the reported fences.
    """
    customers = _read_customers(spark, data_dir)
    return outliers.count_outliers(
        customers, outliers.compute_approximate_fences(customers, MEASURES)
    )


def boxplot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, fences, whiskers and outlier counts for tenure and both charge columns.

    One row per column, using finite values only. Quartiles are interpolated, and each whisker ends at
    the most extreme value within its fence.
    """
    return outliers.compute_boxplot_stats(_read_customers(spark, data_dir), MEASURES)


def outlier_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tenure or charge value outside its column's exact IQR fences, with the customer id.

    Capping will change these values, so the list helps distinguish real business accounts from data
    entry errors. A value equal to a fence is not an outlier.
    """
    customers = _read_customers(spark, data_dir)
    return outliers.list_outliers(
        customers, "customerid", outliers.compute_exact_fences(customers, MEASURES)
    )


def winsorise_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap tenure and both charge columns at their exact IQR fences and count capped values per customer.

    An assertion on every output row fails the job if a value is still outside its fences.
    """
    customers = _read_customers(spark, data_dir).select("customerid", *MEASURES)
    fences = outliers.compute_exact_fences(customers, MEASURES)
    n_outliers = outliers.count_row_outliers(fences)
    capped = outliers.cap_outliers(customers.withColumn("n_capped", n_outliers), fences)
    return capped.filter(
        assert_true(n_outliers == 0, "a capped value lies outside its fences").isNull()
    )


def charge_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and churners in 50 equal-width bins each for monthly and total charges.

    The bins span each column's finite values. Empty bins are included, so the result can be plotted
    directly.
    """
    return distributions.compute_histograms(
        _read_customers(spark, data_dir), ["monthlycharges", "totalcharges"]
    )


def monthly_charge_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of monthly charges at 200 points, to overlay on the histogram.

    The result is empty if there are fewer than two distinct values.
    """
    return distributions.estimate_kernel_density(
        _read_customers(spark, data_dir), "monthlycharges"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between tenure, both charge columns and churn.

    One row per ordered pair, using the customers for whom both values are finite. Helps identify
    collinear features, such as tenure and total charges.
    """
    return distributions.compute_correlations(
        _read_customers(spark, data_dir), [*MEASURES, "churn"]
    )
