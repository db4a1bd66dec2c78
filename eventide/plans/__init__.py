"""Named jobs. Each takes ``(spark, root)``, reads its tables from the folder
``root`` and returns the result DataFrame without running it."""
