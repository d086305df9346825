"""The warehouse's jobs, each a function of a SparkSession and a folder of feed tables.

``silver`` cleanses the feeds, ``gold`` builds the star schema, ``quality`` checks
both, ``audits`` inspects feeds and layers, ``reports`` analyses the star schema,
and ``loads`` writes bronze, silver and gold and maintains customer history.
"""
