"""Data quality reports for delivered files, the raw layer and the silver layer."""
