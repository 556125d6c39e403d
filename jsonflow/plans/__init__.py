"""Ready-made jobs over a tables folder holding ``feed_lines``, ``landed_files`` and
``declared_fields`` (and, for some jobs, other shared tables). Each job is a function of
``(spark, tables_dir)`` returning a DataFrame."""
