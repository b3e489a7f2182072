"""loanrisk: credit-risk analytics for loan portfolios on Apache Spark.

The package turns borrower and loan tables into information-value rankings,
weight-of-evidence bins, default-probability (PD) models, scorecard points,
IFRS 9 stages, expected credit loss (ECL) provisions and reporting tables.
Everything is expressed with DataFrames, Spark SQL and MLlib so that the same
code runs on a laptop and on a large cluster.

Layout:
    sources     table schemas, readers, writers and versioned output folders
    functions   column expressions (stages, LGD, ECL, scorecard points, bands)
    operators   DataFrame-to-DataFrame building blocks (joins, aggregates,
                merges, binning, models, quality checks)
    plans       jobs that read a folder of tables and run one task end to end
    streaming   Structured Streaming versions of the loading and merging jobs
"""

__version__ = "0.1.0"
