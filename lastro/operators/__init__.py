"""DataFrame operators missing from Spark, designed to avoid task skew from hot keys."""
