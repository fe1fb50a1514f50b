"""voltaframe: a Spark-native warehouse for monthly power-generation data.

Raw plant, generation, forecast and data-center tables are landed, cleaned and
joined into staging, dimension, fact and summary tables; served queries,
reusable table operators and data checks are plain DataFrame plans.
"""

__version__ = "0.1.0"
