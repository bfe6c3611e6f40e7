"""tillroll: retail invoice analytics on Spark.

Raw till and web-shop invoice lines are typed, repaired and imputed, turned into
cleaned sales lines with calendar and amount features, and rolled up into
customer RFM segments, returns facts, reporting tables and data-quality checks.
Every operator is a DataFrame -> DataFrame function built from Spark's own
expressions, so Catalyst plans the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
