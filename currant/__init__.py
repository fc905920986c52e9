"""currant: a Spark warehouse for university curriculum data.

Raw responses of a curriculum REST API (plans, structural units, plan details,
assessments, markup and internships) are staged with change detection and
upserts, flattened into a dimensional detail layer, rolled up into dashboard
marts and reported on: status counts, data-quality checks and cumulative
shares over time.  Every step is a DataFrame function, so Catalyst plans the
whole chain and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
