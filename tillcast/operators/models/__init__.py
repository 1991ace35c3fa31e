"""Fitted forecasting models.

Trend-seasonal, seasonal ARIMA and the recurrent network are fitted per
series inside ``groupBy(keys).applyInPandas``: a monthly series has at most a
few hundred rows, so each group is small and bounded, and thousands of series
fit in parallel. Their NumPy cores live in this package as plain functions of
arrays. The boosted-tree model is one MLlib model pooled over all series.
"""
