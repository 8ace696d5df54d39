"""spamdex: text analytics for mail corpora on Spark.

Two families of jobs, both expressed as DataFrame plans:

* indexing: whole-file corpora -> per-document word counts -> a sorted
  inverted index (word -> {document -> count}), its text rendering, and
  corpus statistics;
* spam detection: path labels and hashed term-frequency features, naive
  Bayes and gradient-descent logistic regression trained with distributed
  aggregations, model storage, and scoring of whole tables or streams of
  inbound mail.

Sub-packages: ``functions`` (Column expressions), ``sources`` (readers and
writers), ``operators`` (DataFrame -> DataFrame building blocks), ``plans``
(end-to-end jobs over a folder of tables) and ``streaming``.
"""

__version__ = "0.1.0"
