"""wheelyard: maintenance-history analytics for serial-numbered components on Spark.

The package turns inspection sheets and visit tables into a numbered visit
history, codes every component slot as installed / removed / unchanged, scores
probable serial typing errors, and builds replacement, latest-configuration and
wheel-set lifetime reports.  Every step is a DataFrame transformation; jobs in
``wheelyard.plans`` and ``wheelyard.streaming`` chain them and write results.
"""

__all__ = ["config", "functions", "operators", "sources", "plans", "streaming"]
