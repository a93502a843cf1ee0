"""Fixed vocabularies and constants of the instrument data.

These values define the meaning of the data (aliases, class codes, instrument footer
heights, signal grid) and must stay exactly as written.
"""

# Canonical material names and the aliases written in file names (exact, case-sensitive).
MATERIAL_ALIASES = {
    "UO2": ["UO2", "UO2-Indirect", "UO2-indirect", "UO2-Direct", "UO2-direct", "UO2-Reduction", "UO2-steam"],
    "alphaUO3": ["alphaUO3", "Alpha-UO3", "AlphaUO3", "a-UO3", "A-UO3", "aUO3", "Contaminant-A-UO3", "UO3"],
    "amorphousUO3": ["AmUO3", "amUO3", "Am-UO3", "AUO3"],
    "UO4": ["UO4-2H2O", "UO4"],
    "U3O8": ["U3O8", "238U3O8", "Alpha-U3O8", "233U3O8"],
    "betaUO3": ["Beta-UO3"],
    "SDU": ["Na6U7O24"],
}

# Canonical starting-material names and their aliases (exact, case-sensitive).
STARTING_MATERIAL_ALIASES = {
    "SDU": ["SDU", "dSDU", "eSDU", "nSDU"],
    "MDU": ["dMDU", "eMDU", "nMDU"],
    "UO4": ["UO4-2H2O", "UO4"],
    "washedUO4": ["UO4-washed", "washedUO4", "WashedUO4"],
    "unwashedUO4": ["unwashedUO42H2O", "UO4-unwashed", "UnwashedUO4-2H2O", "UnwashedUO4-2H2O-direct"],
}

# Fixed synthesis-route classes of the paired dataset; the code is the position in this list.
ROUTES = ["U3O8AUC", "U3O8MDU", "U3O8SDU", "U3O8UO4", "UO2AUCd", "UO2AUCi", "UO2MDU",
          "UO2SDU", "UO2UO4", "UO3AUC", "UO3MDU", "UO3SDU", "UO3UO4"]

# Fixed final-material classes of the paired dataset; the code is the position in this list.
FINAL_MATERIALS = ["U3O8", "UO2", "UO3"]

# Instrument families, tested in this order against the header system type and the name token.
INSTRUMENT_FAMILIES = ["Teneo", "Helios", "Quattro", "Quanta", "Nova"]

# Header Dnumber that identifies a Nova instrument when no family name matches.
NOVA_DNUMBER = "D8217"

# Height in pixel rows of the data bar at the bottom of each instrument's images.
FOOTER_ROWS = {"Helios": 79, "Teneo": 46, "Nova": 60}

# Data-bar height used for every micrograph of the paired dataset.
PAIRED_FOOTER_ROWS = 60

# Column names of the 19 positional file-name tokens, in order.
NAME_FIELDS = ["material", "magnification", "resolution", "hfw", "starting_material",
               "calcination_temp", "calcination_time", "aging_time", "aging_temp",
               "aging_humidity", "aging_oxygen", "impurity", "impurity_concentration",
               "detector", "coating", "replicate", "particle", "image", "date"]

# Minimum number of name tokens for a parseable file name.
MIN_NAME_TOKENS = 13

# Number-run pattern used to strip units from measurement tokens.
NUMBER_RUN_PATTERN = r"[0-9]+[.]?[0-9]*|[.][0-9]+"

# TIFF tag holding the instrument's INI-style header text.
HEADER_TAG = 34682

# Common angle grid of processed diffraction signals: 4,096 even points from 10 to 70 degrees.
GRID_START = 10.0
GRID_STOP = 70.0
GRID_POINTS = 4096

# Crops per image and crop edge of the paired dataset; folds of the paired dataset.
PAIRED_CROPS = 10
PAIRED_CROP_SIZE = 256
PAIRED_FOLDS = 5

# Default patch edge for image datasets; images whose body maximum is below this are dark.
DEFAULT_PATCH_SIZE = 256
DARK_THRESHOLD = 100

# Member of a .brml archive that holds the raw scan, and where its points lie below the root.
ARCHIVE_MEMBER = "Experiment0/RawData0.xml"
DATUM_SCHEMA = "DataRoutes array<struct<DataRoute: array<struct<Datum: array<string>>>>>"

# Byte size of a complete stored signal file (float32 (1, 4096) array with its header).
SIGNAL_FILE_BYTES = 16512

# Base folder that manifest scan paths are relative to.
PAIRS_ROOT = "/data/pairs/"

# Catalog column for each column name used in subset specifications.
SPEC_COLUMNS = {
    "Material": "material", "Magnification": "magnification", "Resolution": "resolution",
    "HFW": "hfw", "StartingMaterial": "starting_material", "CalcinationTemp": "calcination_temp",
    "CalcinationTime": "calcination_time", "AgingTime": "aging_time", "AgingTemp": "aging_temp",
    "AgingHumidity": "aging_humidity", "AgingOxygen": "aging_oxygen", "Impurity": "impurity",
    "ImpurityConcentration": "impurity_concentration", "Detector": "detector", "Coating": "coating",
    "Replicate": "replicate", "Particle": "particle", "Image": "image", "Date": "date",
    "DetectorMode": "detector_mode", "FileName": "file_name", "Hash": "hash",
}
