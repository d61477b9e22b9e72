"""Source data quality checks that report where and why the pipeline silently drops or duplicates rows."""
