"""tillcast: sales analytics and forecasting on Spark DataFrames.

Invoice-line exports from a point-of-sale ERP are cleaned into typed sales
lines, rolled up into daily, monthly, item and family tables, described
(seasonality, hours, Pareto concentration), and turned into monthly series
that are backtested, scored, selected by parsimony and forecast with bands.
KPIs against sales targets and rule-based recommendations close the loop.

Every analytic operator is a ``DataFrame -> DataFrame`` function that takes
``keys``: the same logic runs for one company-wide series or for thousands of
branch, family or item series at once.
"""

__version__ = "0.1.0"
