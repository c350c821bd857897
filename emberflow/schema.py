"""Schemas and column groups of the incident data model.

The raw incident table keeps the fire department's published layout: 66
columns in a fixed order. Coded text columns hold ``"code - label"`` (or
``"code -label"``) values that staging splits apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The raw incident layout, in published order, with the type each column is
# stored as. Names (including the misspellings "sytem" and "perfomance") are
# the source feed's own field names.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("incident_number", "string"),
    ("exposure_number", "int"),
    ("id", "string"),
    ("address", "string"),
    ("incident_date", "date"),
    ("call_number", "string"),
    ("alarm_dttm", "timestamp_ntz"),
    ("arrival_dttm", "timestamp_ntz"),
    ("close_dttm", "timestamp_ntz"),
    ("city", "string"),
    ("zipcode", "string"),
    ("battalion", "string"),
    ("station_area", "string"),
    ("box", "string"),
    ("suppression_units", "int"),
    ("suppression_personnel", "int"),
    ("ems_units", "int"),
    ("ems_personnel", "int"),
    ("other_units", "int"),
    ("other_personnel", "int"),
    ("first_unit_on_scene", "string"),
    ("estimated_property_loss", "decimal(18,4)"),
    ("estimated_contents_loss", "decimal(18,4)"),
    ("fire_fatalities", "int"),
    ("fire_injuries", "int"),
    ("civilian_fatalities", "int"),
    ("civilian_injuries", "int"),
    ("number_of_alarms", "int"),
    ("primary_situation", "string"),
    ("mutual_aid", "string"),
    ("action_taken_primary", "string"),
    ("action_taken_secondary", "string"),
    ("action_taken_other", "string"),
    ("detector_alerted_occupants", "string"),
    ("property_use", "string"),
    ("area_of_fire_origin", "string"),
    ("ignition_cause", "string"),
    ("ignition_factor_primary", "string"),
    ("ignition_factor_secondary", "string"),
    ("heat_source", "string"),
    ("item_first_ignited", "string"),
    ("human_factors_associated_with_ignition", "string"),
    ("structure_type", "string"),
    ("structure_status", "string"),
    ("floor_of_fire_origin", "int"),
    ("fire_spread", "string"),
    ("no_flame_spread", "string"),
    ("number_of_floors_with_minimum_damage", "int"),
    ("number_of_floors_with_significant_damage", "int"),
    ("number_of_floors_with_heavy_damage", "int"),
    ("number_of_floors_with_extreme_damage", "int"),
    ("detectors_present", "string"),
    ("detector_type", "string"),
    ("detector_operation", "string"),
    ("detector_effectiveness", "string"),
    ("detector_failure_reason", "string"),
    ("automatic_extinguishing_system_present", "string"),
    ("automatic_extinguishing_sytem_type", "string"),
    ("automatic_extinguishing_sytem_perfomance", "string"),
    ("automatic_extinguishing_sytem_failure_reason", "string"),
    ("number_of_sprinkler_heads_operating", "int"),
    ("supervisor_district", "string"),
    ("neighborhood_district", "string"),
    ("point", "string"),
    ("data_as_of", "timestamp_ntz"),
    ("data_loaded_at", "timestamp_ntz"),
]

RAW_COLUMN_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]
RAW_TYPES: dict[str, str] = dict(RAW_COLUMNS)

_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,4)": T.DecimalType(18, 4),
}


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType of nullable fields from (name, type name) pairs."""
    return T.StructType([T.StructField(name, _TYPES[dtype], True) for name, dtype in columns])


RAW_SCHEMA: T.StructType = struct(RAW_COLUMNS)

# Coded columns split on ' - ' (code, space, dash, space, label).
SPACED_CODE_COLUMNS: list[str] = [
    "primary_situation",
    "action_taken_primary",
    "action_taken_secondary",
    "action_taken_other",
    "detector_alerted_occupants",
    "property_use",
    "area_of_fire_origin",
    "ignition_cause",
    "ignition_factor_primary",
    "ignition_factor_secondary",
    "heat_source",
    "item_first_ignited",
    "human_factors_associated_with_ignition",
]

# Coded columns split on ' -' (no space after the dash).
TIGHT_CODE_COLUMNS: list[str] = [
    "structure_type",
    "structure_status",
    "fire_spread",
    "detectors_present",
    "detector_type",
    "detector_operation",
    "detector_effectiveness",
    "detector_failure_reason",
    "automatic_extinguishing_system_present",
    "automatic_extinguishing_sytem_type",
    "automatic_extinguishing_sytem_perfomance",
    "automatic_extinguishing_sytem_failure_reason",
]

CODE_DELIMITERS: dict[str, str] = {
    **{c: " - " for c in SPACED_CODE_COLUMNS},
    **{c: " -" for c in TIGHT_CODE_COLUMNS},
}

# Coded columns in raw column order.
CODED_COLUMNS: list[str] = [c for c in RAW_COLUMN_NAMES if c in CODE_DELIMITERS]

# Attributes of a location member, in the order they are hashed into its key.
LOCATION_ATTRIBUTES: list[str] = [
    "address",
    "city",
    "zipcode",
    "battalion",
    "station_area",
    "box",
    "supervisor_district",
    "neighborhood_district",
    "latitude",
    "longitude",
]

# Measures carried from the staged incidents into the fact, in fact order.
FACT_MEASURES: list[str] = [
    "suppression_units",
    "suppression_personnel",
    "ems_units",
    "ems_personnel",
    "other_units",
    "other_personnel",
    "estimated_property_loss",
    "estimated_contents_loss",
    "fire_fatalities",
    "fire_injuries",
    "civilian_fatalities",
    "civilian_injuries",
    "number_of_alarms",
    "floor_of_fire_origin",
    "number_of_floors_with_minimum_damage",
    "number_of_floors_with_significant_damage",
    "number_of_floors_with_heavy_damage",
    "number_of_floors_with_extreme_damage",
    "number_of_sprinkler_heads_operating",
]

FACT_COLUMNS: list[str] = ["id", "location_id", "incident_date", *FACT_MEASURES, "data_loaded_at"]

CASUALTY_COLUMNS: list[str] = [
    "fire_fatalities",
    "fire_injuries",
    "civilian_fatalities",
    "civilian_injuries",
]

# The column subset reports of the raw table's current state show.
CURRENT_STATE_COLUMNS: list[str] = [
    "incident_number",
    "exposure_number",
    "id",
    "address",
    "incident_date",
    "alarm_dttm",
    "close_dttm",
    "battalion",
    "suppression_units",
    "estimated_property_loss",
    "estimated_contents_loss",
    "fire_fatalities",
    "fire_injuries",
    "civilian_fatalities",
    "civilian_injuries",
    "number_of_alarms",
    "primary_situation",
    "neighborhood_district",
    "point",
    "data_as_of",
    "data_loaded_at",
]

# Landed feed pages: one JSON record per row, positioned by run, page and row.
FEED_SCHEMA: T.StructType = struct(
    [("run_id", "bigint"), ("page_no", "int"), ("row_no", "int"), ("fetched_at", "timestamp_ntz"),
     ("record", "string")]
)

FETCH_LOG_SCHEMA: T.StructType = struct(
    [("run_id", "bigint"), ("run_date", "date"), ("attempt", "int"), ("started_at", "timestamp_ntz"),
     ("finished_at", "timestamp_ntz"), ("status", "string"), ("mode", "string"), ("cursor_from", "string"),
     ("cursor_to", "string"), ("error", "string")]
)


def staged_column_names() -> list[str]:
    """Columns of the staged table: raw order, coded columns split, point as coordinates."""
    out: list[str] = []
    for name in RAW_COLUMN_NAMES:
        if name in CODE_DELIMITERS:
            out += [f"{name}_id", name]
        elif name == "point":
            out += ["latitude", "longitude"]
        else:
            out.append(name)
    return out
