"""uptake: credit-product propensity for retail-bank accounts, on Apache Spark.

Raw core-banking extracts are staged, turned into per-account behavioural,
demographic and product features, checked, and scored by a calibrated
boosted-tree model whose scores are explained by their strongest drivers.
Every step is a Spark DataFrame job.
"""

__version__ = "0.1.0"
