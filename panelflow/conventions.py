"""Keys, codes and labels defined by the statistics service and the published report format."""

# A series is one energy type in one region; a cell is one data point in a series; an observation
# is a cell's value as returned by one fetch.
SERIES_KEY = ("reg_code", "energy_type")
CELL_KEY = (*SERIES_KEY, "zb_code", "sj_code")
OBSERVATION_KEY = (*CELL_KEY, "fetched_at", "fetch_id")

# Suffixes appended to an energy type's base code to form the indicator codes for the monthly value
# and the year-to-date total.
MEASURE_SUFFIXES = {"cur": "01", "cum": "02"}

# Indicator code suffixes for each measure's year-over-year growth, in percent.
GROWTH_SUFFIXES = {"cur": "03", "cum": "04"}

# Maps each of the service's energy types to its base indicator code and its name in report labels.
ENERGY_CATALOG = {
    "generation": ("A03010G", "发电量"),
    "thermal": ("A03010H", "火力"),
    "wind": ("A03010K", "风力"),
    "solar": ("A03010L", "太阳能"),
}

# The energy type that totals all sources, and the sources that are also reported individually.
TOTAL_ENERGY = "generation"
SOURCE_ENERGIES = ("thermal", "wind", "solar")

# Weights for allocating a combined January and February total between the two months.
JAN_WEIGHT = 1.0
FEB_WEIGHT = 0.85

# The service uses zero as a sentinel for missing values; values within this tolerance count as zero.
ZERO_TOLERANCE = 1e-12

# Analyses only use values above this threshold.
MIN_USABLE_VALUE = 1e-6

# The service reports in units of 100 million kWh.
GWH_PER_UNIT = 100.0

# Default arguments for a report run.
DEFAULT_ENERGIES = "generation,thermal,wind,solar"
DEFAULT_TIME_VALUE = "2011,-2023"
DEFAULT_TIME_LABEL = "2011-2023"
DEFAULT_LAYOUT = "wide"
DEFAULT_OUTDIR = "outputs"

# The region that reports split into two grid zones, and the name suffix for each zone.
SPLIT_REGION_CODE = "150000"
EAST_SUFFIX = " 蒙东"
WEST_SUFFIX = " 蒙西"

# The ratio column for each energy type, and the suffix it has in ratio file headers.
RATIO_COLUMN_BY_ENERGY = {
    "generation": "generation",
    "thermal": "coal",
    "coal": "coal",
    "wind": "wind",
    "solar": "solar",
}
RATIO_COLUMNS = ("wind", "solar", "coal", "generation")
RATIO_HEADER_SUFFIX = "_IME_ratio"

# Fixed report labels and titles.
INDICATOR_NAME_SUFFIX = "发电量当期值(GWh)"
LABEL_HEADING = "指标"
DATABASE_TITLE = "数据库：分省月度数据"
TIME_TITLE_PREFIX = "时间："
REGION_TITLE_PREFIX = "地区："

# Output kinds, as they appear in report names.
WIDE = "WIDE"
VERTICAL = "VERTICAL"
LONG = "CUR_GWh_LONG"
