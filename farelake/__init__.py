"""A taxi trip data lake (raw, silver and gold) on Apache Spark, with audits and analytics."""

__version__ = "0.1.0"
