"""Business code lists.

These are parameters of the pipelines, kept here as their defaults.  Each
pipeline function accepts its own list, so a deployment can pass a newer
one without a code change.
"""

from __future__ import annotations

import datetime as dt

# Tender event types that are offers; every other value is a response.
OFFER_TYPES = ("TENDFRST", "TENDOTHER")
FIRST_OFFER = "TENDFRST"
ACCEPT = "TENDACC"
# Reason code that marks the award events of a tender.
AWARD_REASON = "TNRD"

# Retired service codes and their successors, with the ship date from which
# the successor applies: (old, new, valid_from).
SERVICE_REMAP = (
    ("TLX", "TL", dt.date(2018, 5, 28)),
    ("TLZ", "TLDA", dt.date(2018, 5, 28)),
    ("DSX", "DSD", dt.date(2018, 5, 28)),
    ("IMX", "IMDL", dt.date(2018, 5, 28)),
)

# From this ship date, lanes use destination sites and locations rather
# than postal prefixes.
LANE_CUTOVER = dt.date(2018, 9, 10)

# Tariff snapshots in [start, end) carry the origin site in the zone column.
TARIFF_ZONE_PATCH = (dt.date(2018, 6, 1), dt.date(2018, 9, 10))

# Charge code groups: every listed code maps to its group; any other code,
# NULL included, is an accessorial (ACC).
FUEL_CODES = ("FSC", "FUE", "FSCM", "FSUR", "DFS", "FSCI")
DST_CODES = ("DST", "LHL", "LHC", "TRK", "BASE", "MINC", "FRT", "CONT", "LINE")
OWN_GROUP_CODES = ("EXM", "SCS", "FTP", "TSC", "DIST", "DLTL", "FLAT", "SPOT", "FA_A")
ACCESSORIAL_GROUP = "ACC"


def cost_group_map() -> dict[str, str]:
    groups = {c: "FUEL" for c in FUEL_CODES}
    groups.update({c: "DST" for c in DST_CODES})
    groups.update({c: c for c in OWN_GROUP_CODES})
    return groups


# Cost groups that make up a load's base (line-haul) cost.
BASE_GROUPS = ("DST", "EXM", "DLTL", "FA_A", "SCS", "FTP", "TSC", "FLAT")

# Services whose base cost is line haul whatever the contract rate (rule 1).
FLAT_SERVICES = ("Null", "", "HCPU", "LTL", "LTL7", "MES6", "METL", "TLOC")

# Codes that are not accessorials in the settled-accessorial report.  EXM
# counts as an accessorial there, unlike in the cost decomposition.
NON_ACCESSORIAL_CODES = ("FA_A", "SCS", "FTP", "TSC", "DIST", "DLTL", "FLAT", "SPOT") \
    + FUEL_CODES + DST_CODES

# Labels for charge lines that carry no load.
UNASSIGNED_LOAD_IDS = ("", "MISSING")
SUBSECTOR_SUFFIXES = (" SUB-SECTOR", " SUBSECTOR")

# Customer hierarchy defaults.
MAIN_HIERARCHY = "656"
HIERARCHY_ROOT = "R0000000001"
WIDE_PARENTS = ("G000010000", "G000010007")
BUCKET_SIZE = 5000
MAX_BUCKETS = 11

# Weekday names as stored on tender events, with the column suffix used
# for per-day counts and caps.
WEEKDAYS = (
    ("Monday", "mon"), ("Tuesday", "tue"), ("Wednesday", "wed"),
    ("Thursday", "thu"), ("Friday", "fri"), ("Saturday", "sat"), ("Sunday", "sun"),
)
