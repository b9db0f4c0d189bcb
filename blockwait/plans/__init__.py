"""Predefined jobs and reports over an archive, grouped by subject.

Every plan takes a Spark session and the archive directory, and returns a DataFrame. Plans that write to storage take
a ``work_dir``, which defaults to a scratch directory under ``spark.checkpoint.dir``. When rerun with the same
``work_dir``, a stream resumes, and an export replaces the previous one, which moves to ``_superseded``.

Plans that can be expressed in plain SQL have a reference ``.sql`` file of the same name alongside them, and the tests
compare the two results. Common table expressions used by several of those queries are in ``shared``.
"""
