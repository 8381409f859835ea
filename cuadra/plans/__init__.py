"""Reports and jobs. Each public function takes ``(spark, folder, **parameters)``, reads the
tables it needs from ``folder`` and returns a DataFrame; parameters default to the
business values of the report."""
