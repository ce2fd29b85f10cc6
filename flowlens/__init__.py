"""flowlens: network-flow analytics and intrusion scoring on Apache Spark.

The package turns decoded packet headers into connection flows, trains and
evaluates MLlib classifiers on labelled connection records, scores flows in
batch or with Structured Streaming, and answers the monitoring questions of a
verdict log (attack rates, timelines, breakdowns, history searches).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
