"""Column lists, ranges and vocabularies of the CTG exam domain.

Operators take these as arguments; the values here are the defaults for exam
segments and exported exam sheets.
"""

# The 17 model features of the cleaned training table, in output order.
FEATURES = [
    "lb", "ac", "fm", "uc", "astv", "mstv", "altv", "mltv", "dl", "ds", "dp",
    "width", "mode", "mean", "median", "variance", "tendency",
]

LABEL = "nsp"
ID = "segment_id"

# Valid label codes and their names.
LABEL_CODES = [1, 2, 3]
LABEL_NAMES = {1: "Normal", 2: "Suspect", 3: "Pathologic"}

# Ten-minute rule: a segment is kept when its duration exceeds this many seconds.
MIN_DURATION_S = 600.0

# Plausible physiological ranges (inclusive) used to null impossible values.
BOUNDS = {
    "lb": (80, 200),
    "ac": (0, 10), "dl": (0, 10), "ds": (0, 10), "dp": (0, 10), "mstv": (0, 10), "mltv": (0, 10),
    "fm": (0, 50),
    "uc": (0, 20),
    "astv": (0, 100), "nmax": (0, 100), "nzeros": (0, 100),
    "width": (0, 200),
    "min": (50, 200), "mode": (50, 200), "mean": (50, 200), "median": (50, 200),
    "max": (80, 240),
    "variance": (0, 1000),
    "tendency": (-1, 1),
}

# Whole-cell, case-sensitive tokens that mean "missing" in exported sheets.
MISSING_TOKENS = ["", " ", "na", "n/a", "null", "none", "?", "-", "--"]

# Label column names tried, in order, when looking for the target of a sheet.
LABEL_CANDIDATES = ["nsp", "fetal_health", "class", "label", "target"]

# Short and numeric spellings of the label classes in exported sheets.
LABEL_ALIASES = {"1": "normal", "n": "normal", "2": "suspect", "s": "suspect", "3": "pathologic", "p": "pathologic"}

# Pattern flags and the pattern class: they encode the label and must not be features.
PATTERN_FLAGS = ["pat_a", "pat_b", "pat_c", "pat_d", "pat_e", "pat_ad", "pat_de", "pat_ld", "pat_fs", "pat_susp"]
LEAKAGE = PATTERN_FLAGS + ["class_code"]

# Exam metadata that is not a model input.
METADATA = ["file_name", "exam_date", "seg_file", "start_s", "end_s", "lbe", "recorded_at", "received_at"]

# Columns that identify a load rather than a segment; re-entries differ only in these.
LOAD_COLUMNS = ["segment_id", "received_at"]

# Discrete exam columns profiled by level.
DISCRETE_LEVELS = ["tendency", "nsp", "class_code"] + PATTERN_FLAGS
CROSSTAB_COLUMNS = ["tendency", "nzeros", "ds", "dp", "dr", "nmax", "ac", "dl", "uc", "fm", "class_code"]

# Sheet exports: header spellings of the exam columns and their table names.
SHEET_RENAMES = {"mSTV": "MSTV", "mLTV": "MLTV", "TENDENCY": "Tendency"}
SHEET_LEAKAGE = ["CLASS", "A", "B", "C", "D", "E", "AD", "DE", "LD", "FS", "SUSP"]
SHEET_METADATA = ["FileName", "Date", "SegFile"]
SHEET_TO_TABLE = {"b": "start_s", "e": "end_s"}
SHEET_NUMERIC_OUTPUT = [
    "nsp", "start_s", "end_s", "lbe", "lb", "ac", "fm", "uc", "astv", "mstv", "altv", "mltv",
    "dl", "ds", "dp", "width", "mode", "mean", "median", "variance", "tendency", "dr",
    "min", "max", "nmax", "nzeros",
]

# Numbers as the profiler recognises them (sign, digits, optional fraction, optional exponent).
NUMBER_PATTERN = r"^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$"
# Numbers as the parser accepts them; also allows a trailing decimal point such as "12.".
PARSE_PATTERN = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"

# Seeds of the reproducible splits and resampling.
SPLIT_SEED = 40
RESAMPLE_SEED = 42

# Columns of the exam segment table, in order, with their Spark type names.
EXAM_COLUMNS = [
    ("segment_id", "bigint"), ("file_name", "string"), ("exam_date", "string"), ("seg_file", "string"),
    ("start_s", "double"), ("end_s", "double"), ("lbe", "double"), ("lb", "double"), ("ac", "double"),
    ("fm", "double"), ("uc", "double"), ("astv", "double"), ("mstv", "double"), ("altv", "double"),
    ("mltv", "double"), ("dl", "double"), ("ds", "double"), ("dp", "double"), ("dr", "double"),
    ("width", "double"), ("min", "double"), ("max", "double"), ("nmax", "double"), ("nzeros", "double"),
    ("mode", "double"), ("mean", "double"), ("median", "double"), ("variance", "double"), ("tendency", "double"),
    ("pat_a", "int"), ("pat_b", "int"), ("pat_c", "int"), ("pat_d", "int"), ("pat_e", "int"), ("pat_ad", "int"),
    ("pat_de", "int"), ("pat_ld", "int"), ("pat_fs", "int"), ("pat_susp", "int"), ("class_code", "int"),
    ("nsp", "int"), ("recorded_at", "timestamp"), ("received_at", "timestamp"),
]
EXAM_DOUBLES = [c for c, t in EXAM_COLUMNS if t == "double"]
