"""carepipe: Spark-native jobs for care-provider regulation data.

The package turns raw location/provider snapshots, export feeds, dashboard
event messages and care-home operational tables into validated tables,
model features, risk scores and monitoring reports.  Every job is a
DataFrame plan; nothing is pulled through the Spark driver.

Layout:
    functions/  column-expression builders (rating scores, date parsing, ...)
    sources/    table loading and parsing of raw feeds and messages
    operators/  reusable relational building blocks (dedupe, merge, splits,
                evaluation metrics, drift)
    plans/      the jobs themselves, one module per domain
    streaming/  Structured Streaming versions of the event and ETL jobs
"""

__version__ = "0.1.0"
