"""loadpanel: Spark-native analytics and forecasting for metered hourly load.

The library turns delivered quarter-hour meter files into a clean hourly panel
of ``(station, hour)`` rows, joins station, demand-response, weather and
location data, profiles demand, builds lag and rolling features, trains and
evaluates forecasting models with MLlib, and evaluates outside forecasts.
Every step is a lazy DataFrame transformation that Spark plans and runs in
parallel.
"""

__version__ = "0.1.0"
