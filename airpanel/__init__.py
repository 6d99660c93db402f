"""airpanel: Spark-native analytics for networks of geolocated air-quality sensors.

The package turns irregular device readings, weather feeds, regional pollution
responses and raster tiles into dense hourly panels, profiles and cleans them,
builds proximity graphs and forecasting samples, fits and scores multi-hour
forecasts, and reports them as risk bands. Every operator is a function from
DataFrames to DataFrames; city is a key column, so one job serves all cities.
"""

__version__ = "0.1.0"
