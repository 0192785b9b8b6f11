"""Named registry jobs.  Each takes ``(spark, base_dir)``: the folder holding the registry tables."""
