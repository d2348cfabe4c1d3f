"""Track which pickup months each delivery month in the raw layer covers.

Coverage is cached inside the layer along with each partition's version, so a month is rescanned
only after a job or stream has changed its files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.times import format_month
from farelake.operators.cleaning import raw_pickup_time
from farelake.sources.layers import compute_partition_versions, read_raw_months
from farelake.sources.storage import Storage

MonthCoverage = dict[str, dict[str, int]]


def compute_month_coverage(raw_df: DataFrame) -> MonthCoverage:
    """Count rows by delivery month and pickup month, excluding unparseable pickup times."""
    month_start = F.trunc(raw_pickup_time().cast("date"), "month").alias("first_day")
    counts = raw_df.groupBy("ref_month", month_start).count()
    coverage = {}
    for ref_month, month, count in counts.withColumn(
        "first_day", format_month("first_day")
    ).collect():
        coverage.setdefault(ref_month, {}).update({month: count} if month else {})
    return coverage


def get_delivery_coverage(spark: SparkSession, raw_dir: str) -> MonthCoverage:
    """Return month coverage for the whole raw layer, or an empty dict if it has no partitions."""
    storage = Storage(spark)
    cache_path = f"{raw_dir}/_reach.json"
    versions = compute_partition_versions(spark, raw_dir, "ref_month")
    if not versions:
        return {}
    cached = storage.read_json(cache_path, default={"versions": {}, "reach": {}})
    unchanged = {month for month, _ in versions.items() & cached["versions"].items()}
    coverage = {
        month: counts for month, counts in cached["reach"].items() if month in unchanged
    }
    if versions != cached["versions"]:
        coverage |= compute_month_coverage(
            read_raw_months(spark, raw_dir, versions.keys() - unchanged)
        )
        storage.write_json(cache_path, {"versions": versions, "reach": coverage})
    return coverage
