"""envpanel: environmental and public-health analytics as Spark DataFrame jobs.

The library turns raw climate, disease, fire-detection and air-quality tables
into typed views, weekly and daily panels, grouped statistics, seasonal
decompositions and per-series forecasts.  Every operator takes and returns
Spark DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
