"""Named jobs, each a function of ``(spark, folder)``: passenger and application
reports and transforms, feature recipes, forests, manifest ingest and streams."""
