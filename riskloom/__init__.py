"""Credit-default analytics on Spark.

Layers (bronze, silver, gold), a rule scorecard, portfolio reports, data
quality checks, model training and explanation, drift and fairness
monitoring, and scoring of new applications from tables or streams, all as
DataFrame operators that run distributed.
"""

__version__ = "0.1.0"
