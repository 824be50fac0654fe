"""wicketline: turn landed, deeply nested cricket match JSON into a queryable star schema on Spark.

Layers, each a set of Parquet tables under one root folder:

* raw          one row per accepted JSON document, the three roots kept as VARIANT, with file lineage
* clean        flat match headers, team sheets and ball-by-ball rows
* consumption  date, team, player, venue, match-type and officials dimensions, match and delivery facts

The same DataFrame -> DataFrame transformations serve the batch build
(:func:`wicketline.plans.build.full_build`) and the scheduled refresh
(:func:`wicketline.streaming.refresh.refresh`).
"""

__version__ = "0.1.0"
