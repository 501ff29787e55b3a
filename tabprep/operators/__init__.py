"""Table operators: profiles and reports, outliers, missing values, encodings,
scaling, sketches and skew-safe joins. Learned transforms are ``pyspark.ml``
Estimator/Model pairs whose fitted statistics are small and saved with them."""
