"""gradeflow: graded-sample classification jobs on Spark DataFrames.

The package turns delivered, semicolon-delimited lab files and typed sample
records into labelled feature vectors, trains four multiclass classifiers
(logistic regression, naive Bayes, decision tree, random forest), compares
them on held-out data, keeps them in a model store and scores new data, as
batch and as streaming jobs.

Layout:

* ``sources``   -- reading the landing tables and text files.
* ``functions`` -- column expressions: line parsing, number rules, clamping.
* ``operators`` -- DataFrame operators: ingest, samples, models, metrics, store.
* ``plans``     -- end-to-end jobs: trainer, scorer, request runner, reports.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
