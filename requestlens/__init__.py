"""Service-request analytics on Spark.

Lands paged API responses, keeps the current state of every request, models
it as a star schema (dates, locations, categories), gates publication on
data-quality checks, and answers hotspot, seasonal and resolution questions
with DataFrame plans.
"""

__version__ = "0.1.0"
