"""Business rules shared across jobs."""

# Feed: code of the metal to ingest.
METAL_CODE = "1"

# Warehouse: retention period of the recent table, and the z-score threshold for price anomalies.
RETENTION_MONTHS = 6
ANOMALY_ZSCORE = 3.0

# Forecasting: forecast/holdout horizon, seasonal period and minimum series length, all in quotes.
HORIZON = 14
SEASON = 7
MIN_QUOTES = 45

# Boosted trees: ensemble size, tree depth and shrinkage.
TREE_COUNT = 200
TREE_DEPTH = 3
LEARNING_RATE = 0.05

# Default options for the fitting jobs. `bin_count` is the number of candidate split thresholds per
# feature: about one per four quotes in six months of data. A price more than `spike_moves` typical
# daily moves from its neighbours is an outlier and does not affect the seasonal model's
# coefficients; infinity gives plain least squares.
BIN_COUNT = 32
SPIKE_MOVES = 10.0

# Quality gates: maximum holdout RMSE for registration and for promotion.
TRAINING_ERROR_THRESHOLD = 500.0
PROMOTION_ERROR_THRESHOLD = 600.0

# Model families. Ties are broken alphabetically, which favours the simplest model.
MOVING_AVERAGE = "MovingAverage"
SARIMA = "SARIMAX"
TREE_BOOST = "TreeBoost"

# Run log and registry: training registers under TRAINED_MODEL_NAME, while promotion and prediction
# use SERVED_MODEL_NAME.
EXPERIMENT = "six_month_forecast"
TRAINED_MODEL_NAME = "six_month_forecast"
SERVED_MODEL_NAME = "price_forecast"
FINISHED = "FINISHED"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
