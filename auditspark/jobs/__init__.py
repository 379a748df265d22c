"""``(spark, data_dir)`` entry points: each binds one report to a data folder.

``data_dir`` holds one Parquet dataset per table (``control_actions``,
``companies``, ...). Each job returns a lazy DataFrame; jobs with side
outputs write them below the session's shared folder and return an audit.
Beside each job, a ``*_SQL`` constant states the same result in DuckDB SQL
over the tables registered under their own names; the tests compare both.
"""
