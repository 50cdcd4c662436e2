"""Text corpus preparation: operators that turn raw documents into training data.

Each module holds one operator with a general interface and a job function
of `(spark, data_dir)` that applies it to a whole table.  `corpus_pipeline`
at the top of the repository chains five of them.
"""
