"""Rule tables of the fuel-distribution prospecting preset.

Operators take these as arguments, so a different market can pass its own
tables. Values are listed in the order in which they are evaluated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Counties of the default service area (kept when the county text equals one).
SERVICE_COUNTIES = ("Bucks", "Montgomery", "Philadelphia", "Chester", "Delaware")

# Service-area box for map features: latitude and longitude bounds, inclusive.
SERVICE_BOX = {"lat_min": 39.8, "lat_max": 40.3, "lon_min": -75.6, "lon_max": -74.8}

# Base point the distance rules measure from (latitude, longitude).
BASE_POINT = (40.144, -75.128)

# Product codes of diesel-like fuels and the status code of an active tank.
DIESEL_CODES = ("DIESL", "BIDSL", "HO", "KERO")
ACTIVE_STATUS = "C"

# Capacity buckets: inclusive lower bound in gallons and label, largest first.
CAPACITY_BUCKETS = ((20000, "20K+"), (10000, "10K-20K"), (5000, "5K-10K"), (1000, "1K-5K"))
SMALLEST_BUCKET = "<1K"

# Fuel types of diesel generators (upper-cased substrings).
DIESEL_FUEL_MARKERS = ("DFO", "DIESEL", "DISTILLATE")


@dataclass(frozen=True)
class SectorRule:
    """One row of the sector cascade: code test first (100), then title keywords (70)."""

    sector: str
    prefixes: tuple[str, ...] = ()
    exact: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()
    code_note: str = "NAICS prefix match"


# Sector cascade over industry code and lower-cased industry title.
SECTOR_RULES = (
    SectorRule("Education", prefixes=("611",),
               keywords=("school", "district", "university", "college", "campus")),
    SectorRule("Fleet and Transportation", prefixes=("484", "485", "488"),
               keywords=("trucking", "bus", "coach", "logistics", "intermodal", "yard", "terminal")),
    SectorRule("Construction", prefixes=("23",),
               keywords=("construction", "site work", "excavation", "paving", "utility contractor",
                         "heavy civil")),
    SectorRule("Healthcare", prefixes=("621", "622", "623"),
               keywords=("hospital", "medical center", "surgery", "nursing", "long term care")),
    SectorRule("Utilities and Data Centers", exact=("518210",), prefixes=("22",),
               keywords=("utility", "power", "water", "wastewater", "data center", "colocation")),
    SectorRule("Industrial and Manufacturing", prefixes=("31", "32", "33"),
               keywords=("plant", "fabrication", "manufacturing", "processing")),
    SectorRule("Public and Government", prefixes=("92",),
               keywords=("township", "borough", "county", "municipal", "fire", "police", "public works")),
    SectorRule("Retail and Commercial Fueling", exact=("447110", "447190"),
               keywords=("gas station", "convenience", "c store"), code_note="Exact NAICS match"),
)
# Fallback after the cascade: a 518 prefix is a data-center guess at confidence 50.
SECTOR_FALLBACK = ("Utilities and Data Centers", ("518",), 50, "Partial NAICS prefix match")
SECTOR_UNKNOWN = ("Unknown", 0, "No match found")
DATA_CENTER_NOTE = "Exact NAICS match: data center"

# CRM picklist value of each named sector; anything else is 'Unknown'.
SECTOR_PICKLIST = {
    "Education": "Education",
    "Fleet and Transportation": "Fleet",
    "Construction": "Construction",
    "Healthcare": "Healthcare",
    "Utilities and Data Centers": "Utilities_DataCenters",
    "Industrial and Manufacturing": "Industrial_Manufacturing",
    "Public and Government": "Public_Government",
    "Retail and Commercial Fueling": "Retail_Commercial",
}

# Permit classes in order; the first class with a phrase in the description wins.
PERMIT_CLASSES = (
    ("tank_install", ("tank", "tank install", "new tank", "tank installation")),
    ("tank_replace", ("tank replacement", "replace tank", "tank removal")),
    ("generator_install", ("generator", "generator install", "new generator")),
    ("transfer_switch", ("transfer switch", "ats", "automatic transfer")),
    ("fuel_system", ("fuel system", "fuel line", "fuel piping")),
)

# Fuel and power keywords of bid relevance (13, alphabetical).
BID_KEYWORDS = (
    "backup generator", "bulk fuel", "diesel", "diesel fuel", "emergency power", "fleet fueling",
    "fuel", "fuel delivery", "fuel supply", "generator", "heating fuel", "heating oil",
    "standby generator",
)


@dataclass(frozen=True)
class Rule:
    """A scoring rule: code, points, the column test that fires it, and its phrase.

    ``kind`` selects the test: 'flag' (boolean column true), 'equals' (column
    equals ``value``), 'at_most' (column <= value), 'fleet_at_least'.
    ``group`` makes rules mutually exclusive: the first firing rule of a group wins.
    """

    code: str
    points: int
    kind: str
    columns: tuple[str, ...]
    value: object = None
    phrase: str = ""
    group: str | None = None


# The 30 scoring rules in evaluation order (which is also reason order).
SCORING_RULES = (
    Rule("D_TANK", 40, "flag", ("is_diesel_like",), phrase="Diesel tanks present"),
    Rule("CAP_20K", 25, "equals", ("capacity_bucket",), "20K+", "capacity", "capacity"),
    Rule("CAP_10K", 20, "equals", ("capacity_bucket",), "10K-20K", "capacity", "capacity"),
    Rule("CAP_5K", 15, "equals", ("capacity_bucket",), "5K-10K", "capacity", "capacity"),
    Rule("CAP_1K", 8, "equals", ("capacity_bucket",), "1K-5K", "capacity", "capacity"),
    Rule("ACTIVE", 15, "flag", ("is_active_like",), phrase="Active facility"),
    Rule("FMCSA_50", 20, "fleet_at_least", ("fleet_size", "power_units"), 50, "fleet", "fleet"),
    Rule("FMCSA_10", 10, "fleet_at_least", ("fleet_size", "power_units"), 10, "fleet", "fleet"),
    Rule("HOSP", 15, "flag", ("is_hospital",), phrase="Hospital or healthcare facility"),
    Rule("SCHOOL", 15, "flag", ("is_school",), phrase="School district, university, or bus depot"),
    Rule("DCENTER", 15, "flag", ("is_data_center",), phrase="Data center"),
    Rule("ECHO", 10, "flag", ("is_echo",), phrase="ECHO facility registry"),
    Rule("NEAR", 10, "at_most", ("distance_miles",), 25, "distance", "distance"),
    Rule("NEAR40", 5, "at_most", ("distance_miles",), 40, "distance", "distance"),
    Rule("WEB_INTENT", 10, "flag", ("web_intent",), phrase="Website language indicates intent"),
    Rule("SECTOR_FLEET", 20, "equals", ("sector_primary",), "Fleet and Transportation", "SECTOR_FLEET", "sector"),
    Rule("SECTOR_CONSTR", 15, "equals", ("sector_primary",), "Construction", "SECTOR_CONSTR", "sector"),
    Rule("SECTOR_HEALTH", 15, "equals", ("sector_primary",), "Healthcare", "SECTOR_HEALTH", "sector"),
    Rule("SECTOR_EDU", 10, "equals", ("sector_primary",), "Education", "SECTOR_EDU", "sector"),
    Rule("SECTOR_UTIL_DC", 15, "equals", ("sector_primary",), "Utilities and Data Centers", "SECTOR_UTIL_DC", "sector"),
    Rule("SECTOR_MFG", 10, "equals", ("sector_primary",), "Industrial and Manufacturing", "SECTOR_MFG", "sector"),
    Rule("SECTOR_PUBLIC", 5, "equals", ("sector_primary",), "Public and Government", "SECTOR_PUBLIC", "sector"),
    Rule("SECTOR_RETAIL", 5, "equals", ("sector_primary",), "Retail and Commercial Fueling", "SECTOR_RETAIL", "sector"),
    Rule("EIA_GEN", 15, "flag", ("eia_gen", "generator_flag"), phrase="EIA diesel generator present"),
    Rule("ECHO", 10, "flag", ("echo_flag",), phrase="ECHO facility registry"),
    Rule("OSM_DEPOT", 10, "flag", ("osm_depot", "depot_flag", "yard_flag", "terminal_flag"),
         phrase="Bus depot or logistics yard present"),
    Rule("BID_OPEN", 10, "flag", ("bid_open",), phrase="Relevant bid open"),
    Rule("PERMIT_RECENT", 10, "flag", ("permit_recent",),
         phrase="Tank or generator permit issued in last 12 months"),
    Rule("MULTI_SITE", 5, "flag", ("multi_site",), phrase="Brand appears at 2+ entities within 25 miles"),
    Rule("INCUMBENT", -10, "flag", ("has_incumbent",), phrase="Incumbent named on site page"),
    Rule("DNC", -15, "flag", ("is_dnc",), phrase="CRM do not contact flag"),
)

# Phrases with a value: template and the default text used when the value is null or 0.
CAPACITY_PHRASE = "Diesel tanks {v} gal"
CAPACITY_DEFAULTS = {"CAP_20K": "20,000+", "CAP_10K": "10,000-20,000",
                     "CAP_5K": "5,000-10,000", "CAP_1K": "1,000-5,000"}
FLEET_PHRASE = "FMCSA fleet size {v} power units"
FLEET_DEFAULTS = {"FMCSA_50": "50+", "FMCSA_10": "10-49"}
DISTANCE_PHRASE = "{v} miles from base"
DISTANCE_DEFAULTS = {"NEAR": "Within 25", "NEAR40": "25-40"}

SCORE_CAP = 100
# Tier thresholds: minimum score and tier name, highest first; below all is 'Park'.
TIERS = ((80, "Tier A"), (60, "Tier B"), (40, "Tier C"))
LOWEST_TIER = "Park"


@dataclass(frozen=True)
class RuleSet:
    rules: tuple[Rule, ...] = SCORING_RULES
    cap: int = SCORE_CAP
    tiers: tuple[tuple[int, str], ...] = TIERS
    lowest_tier: str = LOWEST_TIER
    extra: dict = field(default_factory=dict)


DEFAULT_RULES = RuleSet()
