"""Report configuration: the chart list, palettes, windows and hand-kept lists.

Everything here is data.  Reports take these values as arguments with these
defaults, so a team can change a chart, a palette or a window without
touching report code.
"""

from __future__ import annotations

from dataclasses import dataclass

COORDINATION_GROUP = "CGMS"
# Document types that mark the web page of a system or platform.
SYSTEM_WEB_PAGE, PLATFORM_WEB_PAGE = "Observing System Webpage", "Platform Webpage"
PARTNER_NETWORKS = ["IIAD-Interagency", "IIAD-International"]
SATELLITE_TYPE_MARKER = "Satellite"
PLAN_SECTION_MARKER = "CGMS Information - "
PARTNER_SECTION_MARKER = "IIAD Information -"
INACTIVE_PHASES = ["Failed", "Retired", "Degraded"]
GONE_PHASES = ["Failed", "Retired"]
FAILED_ELEMENT_TYPES = ["Failed", "Degraded"]

SENSOR_WINDOW = (2022, 2032)
COUNTRY_WINDOW = (2022, 2040)
DEFAULT_COUNTRY = "Zhenlan"
DEFAULT_AS_OF = "2026-01-01"
# Cell colours of a country's coverage charts, by coarse orbit class.
COUNTRY_COLORS = {"SS": "#9ECAE1", "Drift": "#08306B", "Geo": "#980043"}

# Keys of the coverage section of a platform's plan text.
SENSORS_KEY = "Sensors"
INSTRUMENT_TYPES_KEY = "Instrument Types"
USABLE_KEY = "Is data currently usable"
USABLE_BY_KEY = "If no, by what date"
# Keys of the partner-inventory status attributes, in report order.
STATUS_KEYS = [
    ("agreement_status", "Agreement Status"),
    ("nesdis_status", "NESDIS Status"),
    ("data_available", "Data Available to NESDIS"),
    ("ia_evaluation", "IA Evaluation of data availability"),
]

# Timeline variants: the sort keys of a coverage chart, in order.
BY_ORBIT = "by_orbit"            # orbit code, platform, end of life
BY_LAUNCH = "by_launch"          # orbit code, launch date, platform
BY_ORBIT_NAME = "by_orbit_name"  # orbit code, platform, launch date
BY_NAME = "by_name"              # platform, orbit code, launch date
UNBUCKETED = "unbucketed"        # one sun-synchronous class; code, platform, launch
VARIANTS = [BY_ORBIT, BY_LAUNCH, BY_ORBIT_NAME, BY_NAME, UNBUCKETED]


@dataclass(frozen=True)
class Chart:
    rank: int
    sensor: str
    variant: str
    palette: str


# The coverage chart list: sensor class (spelled as the catalog spells it),
# timeline variant and palette, in chart order.
CHARTS = [
    Chart(1, "Microwave Sounder", BY_LAUNCH, "colormatrix2"),
    Chart(2, "Hyperspectral Infrared Sounder", BY_LAUNCH, "colormatrix"),
    Chart(3, "Radio Occultation", UNBUCKETED, "colormatrix_ro"),
    Chart(4, "Multi-purpose Meteorological Imager GEO", BY_NAME, "colormatrix4"),
    Chart(5, "Multi-purpose Meteorological Imager LEO", BY_LAUNCH, "colormatrix2"),
    Chart(6, "Multi-viewing, Multi-channel, Multi-polarisation imager", BY_ORBIT, "colormatrix2"),
    Chart(7, "Lightning Mapper", BY_ORBIT, "colormatrix3"),
    Chart(8, "Broadband Short/Long Wave Radiometer", BY_LAUNCH, "colormatrix2"),
    Chart(9, "Visible/UV Radiometer", BY_LAUNCH, "colormatrix"),
    Chart(10, "UV Limb Spectrometer", BY_LAUNCH, "colormatrix2"),
    Chart(11, "SWIR Imaging Spectrometer", BY_LAUNCH, "colormatrix2"),
    Chart(12, "Precipitation Radar", BY_LAUNCH, "colormatrix2"),
    Chart(13, "Microwave Imager", BY_LAUNCH, "colormatrix2"),
    Chart(14, "Narrow Band Visible & Near Infrared Imager", BY_ORBIT_NAME, "colormatrix2"),
    Chart(15, "Radar Altimetry", BY_ORBIT, "colormatrix2"),
    Chart(16, "Scatterometer", BY_LAUNCH, "colormatrix2"),
    Chart(17, "Sub-Millimeter Ice Cloud Imager", BY_ORBIT, "colormatrix2"),
    Chart(18, "Synthetic Aperture Radar", BY_ORBIT, "colormatrix2"),
    Chart(19, "High Resolution Optical Imager", BY_ORBIT, "colormatrix2"),
    Chart(20, "Coronograph", BY_ORBIT, "colormatrix2"),
    Chart(21, "EUV Imager", BY_LAUNCH, "colormatrix2"),
    Chart(22, "X-ray Spectrograph", BY_LAUNCH, "colormatrix_xray"),
    Chart(23, "Energetic Particle Sensor LEO & L1", BY_LAUNCH, "colormatrix_energetic_particle_LEO"),
    Chart(24, "Energetic Particle Sensor GEO - Low energy electrons and protons", BY_NAME,
          "colormatrix_energetic_particle_GEO_low"),
    Chart(25, "Energetic Particle Sensor GEO - High energy electrons and protons", BY_NAME,
          "colormatrix_energetic_particle_GEO_high"),
    Chart(26, "Energetic Particle Sensor GEO - Very high energy protons", BY_ORBIT,
          "colormatrix_energetic_particle_GEO_high"),
    Chart(27, "Energetic Particle Sensor GEO - Energetic heavy ions", BY_ORBIT,
          "colormatrix_energetic_particle_GEO_high"),
    Chart(28, "Magnetometer", BY_ORBIT, "colormatrix_mag"),
    Chart(29, "Plasma Analyzer", BY_ORBIT, "colormatrix2"),
]
SENSOR_CLASSES = [c.sensor for c in CHARTS]

# The dashboard draws the energetic-particle classes as one chart, without a
# palette of its own, and orders three charts by orbit.
PARTICLE_CHART = "Energetic Particle Sensor"
DASHBOARD_BY_ORBIT = ["Microwave Imager", "EUV Imager", PARTICLE_CHART]

# Hand-kept corrections: key dates known to be wrong, as (acronym, date text).
SYSTEM_DATE_EXCLUSIONS = [
    ("JASON-2/3", "06-08-2008"),
    ("JASON-2/3", "12-31-2020"),
    ("Aqua", "12-31-2022"),
    ("Aura", "01-01-2022"),
    ("CYGNSS", "12-15-2016"),
    ("SMAP", "12-31-2025"),
    ("Meteosat 8-11", "12-31-2022"),
]
PLATFORM_DATE_EXCLUSIONS = [
    ("Landsat-8", "12-31-2025"),
    ("RCM-1/2/3", "12-31-2024"),
    ("NASA SMAP", "12-31-2025"),
    ("EOS-AURA", "01-01-2022"),
    ("Aqua", "12-31-2022"),
    ("Jason-3", "12-31-2020"),
    ("Meteosat-10", "12-31-2024"),
    ("Meteosat-11", "12-31-2024"),
    ("METOP-B", "12-31-2024"),
    ("METOP-C", "12-31-2024"),
    ("ScatSat-1", "12-31-2024"),
    ("Sentinel-3A", "12-31-2023"),
    ("Sentinel-1B", "12-31-2024"),
    ("Sentinel-1A", "12-31-2021"),
]

# Instruments that a mission is named after; their values replace the host
# platform's where platforms are described by instrument.
OVERRIDE_INSTRUMENTS = ["TSIS-2", "SENTINEL-4A", "SENTINEL-4B", "ISS-EMIT", "MOLI Lidar",
                        "MOLI Imager", "ISS-DESIS"]
# Affiliation types as the reports match them, exactly; other spellings
# (case, blanks) silently fall out of owner and supplier lists.
AFFILIATION_TYPES = ["OBSERVING SYSTEM OWNER", "OBSERVING SYSTEM OPERATOR", "PLATFORM OWNER",
                     "PLATFORM OPERATOR", "SENSING ELEMENT SUPPLIER", "SENSING ELEMENT OWNER"]
# Organisation tables and the entity id each row belongs to.
ORG_TABLES = [("system_orgs", "system_id"), ("platform_orgs", "platform_id"),
              ("element_orgs", "sensing_element_id")]

# Platforms left out of the mission inventory, by acronym and by name.
INVENTORY_DROPPED_ACRONYMS = ["ALOS-1", "FY1", "MTSAT", "Landsat-7", "GRACE-1/2", "Jason-2",
                              "DMSP", "Landsat-5"]
INVENTORY_DROPPED_NAMES = ["nasa-topex, poseidon series-spacecraft"]
