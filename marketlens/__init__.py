"""Distributed e-commerce sales reporting on Spark.

The package turns order lines, page views, the SKU catalogue and campaign
entries into the reports a marketplace sales team runs every day: a
deep-discount order alert, a category target sheet and a weighted ranking
of deal candidates, plus the monitoring, sales and campaign reports built
from the same operators.

Layout:

- ``sources``: declared table schemas, scans and report sinks.
- ``functions``: column expressions for dates, money and text.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: the reports, composed from operators.
- ``streaming``: reports kept current from streamed input.
- ``jobs``: runnable entry points of the form ``job(spark, data_dir)``.
"""

__version__ = "0.1.0"
