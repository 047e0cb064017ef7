"""tessera: data-quality and analytics jobs for transaction tables on Apache Spark.

The package turns published CSV records of flat resale transactions into
reconciled datasets: it stages records with row lineage, profiles and
standardises columns, sets invalid rows aside with machine-readable reasons,
keeps the best row of each duplicate group, flags unit-price outliers within
peer groups, derives lease terms and hashed identifiers, and publishes CSV and
partitioned Parquet zones with a manifest that reconciles their row counts.

Every operator is a function from DataFrames (plus column names and
parameters) to a DataFrame, so stages compose with ``DataFrame.transform`` and
Catalyst plans the whole chain.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
