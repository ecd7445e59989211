"""Turn messy tabular extracts into clean, validated, analysis-ready tables with PySpark."""
