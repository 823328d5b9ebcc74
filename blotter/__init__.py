"""blotter: incident-report analytics as Spark DataFrame jobs.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``. Plans read the incident tables, chain operators and
return a DataFrame without collecting rows to the driver.
"""

__version__ = "0.1.0"
