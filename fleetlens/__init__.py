"""fleetlens: delivery-fleet analytics on Spark.

Loads and types the fleet's text exports, matches every stop to nearby weather
and traffic readings, derives delay features, trains and applies a boosted-tree
delay model, and re-sequences the stops of every route to cut travel time and
missed delivery windows -- in batch over whole fleets or on request streams.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
