"""sellerlake: a Spark-native analytics engine for a marketplace seller's data.

Raw JSON feeds of orders, settlements, advertising and keyword suggestions land
in append-only bronze logs. This package turns them into typed silver views,
four report tables (order lines, campaign-days, keyword trends, operating
expenses), period reports, data-quality checks and a table-health monitor.
Every function takes and returns Spark DataFrames; nothing is collected to the
driver except catalog metadata and one-row verdicts.
"""

__version__ = "0.1.0"
