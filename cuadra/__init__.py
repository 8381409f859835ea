"""cuadra: batch and streaming business reports for a clinic chain, a card issuer and a
rental agency, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   - reading the raw tables and the shared code lists.
* ``functions`` - Column builders for text, numbers, dates and national ids.
* ``operators`` - reusable DataFrame operators: current-row selection, ordered
  numbering and running sums that survive skew, interval merging, sinks, layouts.
* ``plans``     - the reports and jobs, one function of ``(spark, folder, ...)`` each.
* ``streaming`` - the Structured Streaming jobs over the voucher, payment and card feeds.
"""

__version__ = "0.1.0"
