"""Names and constants shared by the jobs.

Values that fix the meaning of the feature table (column order, band edges and
labels, the missing-value token, the podium threshold) live here so that every
job and test reads them from one place.
"""

# Text that the raw race tables use for a missing value.
NULL_TOKEN = "\\N"

# A finishing order at or below this is a podium.
PODIUM_THRESHOLD = 3

# Rolling form: the current result plus this many earlier ones.
FORM_WINDOW = 5

# Right-closed band edges (lo, hi] and their labels for the two rolling means.
BAND_EDGES = (0.0, 5.0, 10.0, 25.0)
GRID_BAND_LABELS = ("front", "mid", "back")
FINISH_BAND_LABELS = ("strong", "average", "weak")

# The seven numeric model inputs, in model-input order.
NUMERIC_FEATURES = (
    "grid",
    "laps",
    "year",
    "round",
    "driver_age",
    "driver_experience",
    "constructor_experience",
)

# The four categorical model inputs, in model-input order.
CATEGORICAL_FEATURES = (
    "constructorId",
    "circuitId",
    "avg_grid_last_5_cat",
    "avg_finish_last_5_cat",
)

# Categorical inputs that hold integer ids (ordered numerically, not as text).
ID_FEATURES = ("constructorId", "circuitId")

LABEL = "podium_finish"

# The 12 columns of the feature table after the key, in output order.
FEATURE_COLUMNS = NUMERIC_FEATURES + CATEGORICAL_FEATURES + (LABEL,)

# The six stored classifiers, in report order.
MODEL_NAMES = (
    "logistic_regression",
    "decision_tree",
    "knn",
    "gaussian_nb",
    "random_forest",
    "boosted_trees",
)

# Sampling sizes of the prepare and train jobs.
SAMPLE_SIZE = 1500
TRAIN_SIZE = 1000
TEST_SIZE = 500
HOLDOUT_FRACTION = 0.2
SEED = 42

# Season cutoff of the temporal split: earlier seasons fit, later ones test.
TEMPORAL_CUTOFF = 2024
