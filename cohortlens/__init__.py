"""cohortlens: cohort analytics and binary-outcome modelling on Spark.

The package turns student intake sheets into a cleaned, pseudonymised
feature table, profiles every cohort (quality, outliers, grouped rates,
distribution drift) and compares classifiers on exact stratified splits.
Every job is a DataFrame plan; nothing row-level is collected to the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
