"""Defaults for the vehicle-safety configuration of the pipeline.

Everything here is data, not logic: column names, vocabularies and lookup maps
that the generic operators take as arguments.
"""

from __future__ import annotations

# Column that defines file order and identifies a raw record.
ORDER_COL = "src_row"
ID_COL = "vehicle_id"

YEAR_COL = "MODEL_YR"
TYPE_COL = "VEHICLE_TYPE"
STARS_COL = "OVERALL_STARS"
WEIGHT_COL = "CURB_WEIGHT"
DRIVE_COL = "DRIVE_TRAIN"
FRAME_COL = "BODY_FRAME"
SEATING_COL = "NUM_OF_SEATING"
SEATING_MIN_COL = "NUM_OF_SEATING_MIN"

# Declared types of the known non-equipment columns, in source-file order.
# Equipment columns are text; any other column passes through as read.
DECLARED_COLUMNS = [
    ("src_row", "bigint"),
    ("MAKE", "string"),
    ("MODEL", "string"),
    ("MODEL_YR", "bigint"),
    ("VEHICLE_TYPE", "string"),
    ("VEHICLE_CLASS", "string"),
    ("BODY_STYLE", "string"),
    ("DRIVE_TRAIN", "string"),
    ("BODY_FRAME", "string"),
    ("NUM_OF_SEATING", "string"),
    ("CURB_WEIGHT", "double"),
    ("OVERALL_STARS", "double"),
    ("FRNT_STARS", "double"),
    ("SIDE_STARS", "double"),
    ("ROLLOVER_STARS", "double"),
    ("NOTES", "string"),
]

# Text read as missing when it is a whole field, matched exactly and untrimmed:
# the default missing-data tokens of the common CSV readers.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Drive-train spellings fixed after strip and upper-casing; other text stays as it is.
DRIVE_TRAIN_FIXES = {"ADW": "AWD", "4X4": "4WD", "4X2": "2WD"}

# Body-frame spellings, matched after strip and lower-casing, and their canonical names.
BODY_FRAME_NAMES = {
    "uni-body": "Uni-Body",
    "uni body": "Uni-Body",
    "body-on-frame": "Body-on-Frame",
    "body on frame": "Body-on-Frame",
    "frame-based": "Body-on-Frame",
}

# The three main vehicle types, matched exactly.
MAIN_TYPES = ["PC", "MPV", "TRUCK"]

# Model year from which the current crash-test protocol applies.
PROTOCOL_YEAR = 2011
POST_PROTOCOL = "Post-2011 protocol"
PRE_PROTOCOL = "Pre-2011 protocol"

# Five-year bins for the era-stratified correlation.
YEAR_BIN_WIDTH = 5

# Features whose distinct texts are counted by default.
DISTINCT_FEATURES = ["ABS", "SEAT_BELT_PRETENSIONER", "DAY_RUN_LIGHTS"]

# Classifier batching and retries.
BATCH_SIZE = 25
MAX_ATTEMPTS = 3

# Modelling: seed and test-share threshold on the split hash (0x33333333 / 16**8 = 0.2).
SPLIT_SEED = 42
SPLIT_THRESHOLD = "33333333"
FOREST_TREES = 200
FOREST_DEPTH = 6

# Columns of the dashboard export, in file order.
EXPORT_COLUMNS = [
    "vehicle_id", "MAKE", "MODEL", "MODEL_YR", "VEHICLE_TYPE", "VEHICLE_CLASS", "DRIVE_TRAIN",
    "OVERALL_STARS", "equipment_score", "n_features_scored", "protocol_era",
]
