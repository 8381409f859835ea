"""Column builders shared by the reports. All are JVM-side Spark expressions except
``nfc``, a vectorised pandas UDF, because Spark has no Unicode normalisation."""
