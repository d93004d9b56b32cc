"""Label users by age and gender on Spark, and evaluate those labels against a panel.

* ``functions``: column expressions.
* ``sources``: readers and writers for tables and text files.
* ``operators``: DataFrame transformations.
* ``models``: classifiers and score calibration.
* ``plans``: batch ETL jobs.
* ``streaming``: jobs that incrementally update a table as files arrive.
"""
