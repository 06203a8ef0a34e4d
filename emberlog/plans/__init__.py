"""Jobs: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``records``, ``batches``, ``trailing``, ``windows``, ``reports``, ``files``,
``store``, ``retention`` and ``streams`` group the jobs by what they read and
answer; see the README for the list.
"""
