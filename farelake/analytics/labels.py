"""Human-readable labels for trip codes, joined from a multilingual lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import Lookup

# Maps each coded trip column (also its `code_set` in the label table) to its output label column.
LABEL_COLUMNS = {
    "payment_type": "payment_type_label",
    "ratecode_id": "ratecode_label",
    "vendor_id": "vendor_label",
}


def with_labels(trips: DataFrame, labels: DataFrame, locale: str = "en") -> DataFrame:
    """Add a label for each coded column (null if missing for `locale`) without duplicating rows."""
    labels_by_code = (
        labels.filter(F.col("locale") == locale)
        .groupBy("code")
        .pivot("code_set", list(LABEL_COLUMNS))
        .agg(F.min("label_text"))
    )
    lookup = Lookup(labels_by_code)
    for code_set, label_col in LABEL_COLUMNS.items():
        trips = lookup.attach(
            trips, [code_set], {"code": code_set, code_set: label_col}
        )
    return trips
