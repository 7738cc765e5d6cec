"""Cohort (vintage) analytics for credit-card portfolios on Apache Spark.

The library turns a fact table of card conversions and a log of acquisition
touches into monthly-cohort measures of limit utilization and overdue debt,
broken down by segment, policy, acquisition channel and customer dimensions.
Everything is expressed with DataFrame operations so that Catalyst plans the
work and the cluster scales it.
"""

from vintagelab.spec import CohortSpec, DEFAULT_SPEC

__all__ = ["CohortSpec", "DEFAULT_SPEC"]
