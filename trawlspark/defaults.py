"""Fixed survey parameters.

These values define the published index method; changing one changes the
numbers every report carries.  They are plain data so that another survey
can pass its own through the operator arguments.
"""

# Keys of the four survey levels.  ``survey_year`` (the folder year) is part of
# every key, so all years can share one plan.
MISSION_KEY = ["survey_year", "startyear", "platform", "missionnumber"]
TOW_KEY = MISSION_KEY + ["serialnumber"]
CATCH_KEY = TOW_KEY + ["catchsampleid"]

# Depth-layer codes used in ``fishingdepthmax`` at 9000 and above, mapped to the
# number of 20 m layers the trawl fished.  Codes not listed mean "unknown".
DEPTH_LAYER_CODES = {
    9001: 1, 9006: 1, 9009: 1, 9011: 1, 9013: 1,
    9002: 2, 9007: 2, 9010: 2, 9012: 2, 9014: 2,
    9003: 3, 9008: 3, 9018: 3,
    9004: 4,
    9005: 5,
    9019: 7,
}
# First depth value read as a layer code rather than metres.
DEPTH_CODE_START = 9000
# Thickness of one fishing layer in metres.
LAYER_THICKNESS_M = 20.0
# Tows with more layers than this are dropped (see ``reject_depth_outliers``).
MAX_DEPTH_LAYERS = 8

# Swept-area constants: metres per nautical mile and the net opening in metres.
METRES_PER_NMI = 1852.0
NET_WIDTH_M = 20.0

# Station filter: accepted station types (null also passes), gears, gear
# condition and sample quality codes.
STATION_TYPES = ["9"]
GEARS = ["3513", "3514"]
GEAR_CONDITIONS = ["1"]
SAMPLE_QUALITIES = ["1"]

# Catch filter: catch groups kept outright, and reporting groups whose aliases
# also keep a catch (krill, amphipods, jellyfish).
KEPT_CATCH_GROUPS = ["10", "13"]
KEPT_ALIAS_GROUPS = ["Euphausiids total", "Amphipods", "Jellyfish total"]

# Capture-efficiency (Keff) curves by aphia code, evaluated at the length-class
# midpoint ``lgr`` in cm: (plateau below, plateau value, curve below, a, b) for
# keff = a * exp(b * lgr); 1 above the curve.  A plateau of None means none.
KEFF_CURVES = {
    "126436": (2.8, 10.0, 14.7, 17.065, -0.1932),   # cod
    "126437": (2.8, 10.0, 14.7, 17.065, -0.1932),   # haddock
    "126441": (2.8, 10.0, 14.7, 17.065, -0.1932),   # saithe
    "126433": (2.8, 10.0, 14.7, 17.065, -0.1932),   # polar cod
    "126417": (4.1, 30.0, 9.8, 357.23, -0.6007),    # herring
    "126735": (None, None, 11.7, 7.2075, -0.1688),  # capelin
}
KEFF_SPECIES = ["126436", "126437", "126441", "126433", "126417", "126735"]

# Biomass raising factors for the capture-efficiency corrected index, by group.
BIOMASS_KEFF_FACTORS = {
    "Boreogadus saida": 5.0,
    "Clupea harengus": 5.9,
    "Gadus morhua": 3.8,
    "Mallotus villosus": 5.0,
    "Melanogrammus aeglefinus": 2.8,
}
# Groups computed but left out of the published index table.
UNPUBLISHED_GROUPS = ["Sebastes mentella", "Liparidae"]

# Raised totals are reported in millions (abundance) and thousand tonnes.
INDEX_DIVISOR = 1_000_000.0

# Decade classes of corrected density for the density maps: class k holds
# [10^(k+1), 10^(k+2)), class 0 everything below 100.
DENSITY_DECADE_BREAKS = [100.0, 1_000.0, 10_000.0, 100_000.0, 1_000_000.0]

# Prediction grid size and variogram binning (fractions of the cutoff, which is
# 0.35 of the observation box diagonal).
GRID_POINTS = 10_000
VARIOGRAM_CUTOFF_FRACTION = 0.35
VARIOGRAM_BAND_PERCENTS = [0, 2, 4, 6, 9, 12, 15, 25, 35, 50, 65, 80, 100]

# Ship names that the catalogue spells differently from the manifest.
SHIP_NAME_FIXES = {"G.O. Sars": "G.O.Sars"}

# Upper bound on rows of a rule or geometry table that the jobs embed in an
# expression or a pivot (a larger one is an input error) or broadcast (a larger
# one is joined by shuffling instead).
MAX_RULE_ROWS = 100_000
# Upper bound on the size, as JSON text, of a table the jobs broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
