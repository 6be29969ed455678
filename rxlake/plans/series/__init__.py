"""Product-level and national monthly time series: statistics, seasonality, stationarity and clustering."""
