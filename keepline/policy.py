"""Business constants shared by all jobs."""

# Probabilities at or above this threshold predict churn. It is below 0.5 because a false negative
# (a missed churner) costs more than a false positive (an unnecessary call).
CHURN_THRESHOLD = 0.4

# Decision thresholds at which models are compared.
COMPARED_THRESHOLDS = (0.5, 0.4, 0.3, 0.25)

# Fraction of customers held out from training for model evaluation.
HOLD_OUT_SHARE = 0.2

# Outlier fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# Number of nearest neighbours used for SMOTE oversampling.
N_NEIGHBOURS = 5

# Seed for all random operations.
SEED = 42

# Campaigns and early warnings are evaluated against churn notices given within this many days.
OUTCOME_DAYS = 90

# Forecast horizon, in months, for the future charges that make up customer lifetime value.
VALUE_HORIZON_MONTHS = 60
