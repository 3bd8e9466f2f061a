"""paddock: a Spark-native workflow from raw race-archive tables to evaluated podium classifiers.

The package merges the archive's tables on their keys, profiles and repairs missing
values, derives months, lap times and the podium label, reports category frequencies
and feature correlations, scales and encodes features, and tunes, scores, explains and
compares logistic regression, random forest and linear SVM models.  Every step is a
function over Spark DataFrames or a stock ``pyspark.ml`` stage, so the same code runs
on a laptop and on a cluster.
"""

__version__ = "0.1.0"
